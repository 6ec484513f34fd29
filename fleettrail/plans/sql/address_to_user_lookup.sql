WITH lookups AS (SELECT DISTINCT * FROM address_lookups),
candidates AS (
    SELECT lookup_id, e.*
    FROM lookups l
    JOIN accepted_events e ON e.internal_ip = l.internal_ip AND e.azure_client_ip = l.public_ip
        AND e.event_time BETWEEN l.seen_at - INTERVAL 20 MINUTE AND l.seen_at
), answers AS (
    SELECT
        lookup_id, event_id, event_time, user_email, directory_device_id, session_id,
        ${confidence} AS attribution_confidence,
        count(DISTINCT directory_device_id) FILTER (${has_device}) OVER (PARTITION BY lookup_id)
            AS candidate_devices
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT lookup_id, answers.* EXCLUDE (lookup_id) REPLACE (
    coalesce(candidate_devices, 0) AS candidate_devices)
FROM lookups LEFT JOIN answers USING (lookup_id)
