WITH events AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY session_id ORDER BY received_at, event_id) = 1
            AND session_id NOT IN (SELECT session_id FROM stored_sessions) AS inserts
    FROM (${store_rows})
), sessions AS (
    SELECT session_id AS session_ref, * FROM stored_sessions
    UNION ALL
    SELECT
        if(session_minted, 'event:' || event_id, session_id),
        session_id, directory_device_id, serial_number, user_email, received_at, received_at,
        internal_ip, azure_client_ip, attribution_confidence, extension_version, org_unit, school,
        true, received_at, received_at
    FROM events WHERE inserts
), updates AS (
    SELECT
        session_id, max(received_at) AS seen, bool_or(event_type IN ('LOGOUT', 'SESSION_END')) AS ends
    FROM events WHERE NOT inserts GROUP BY ALL
)
SELECT s.* REPLACE (
    coalesce(seen, last_seen) AS last_seen,
    is_active AND ends IS NOT true AS is_active,
    coalesce(seen, updated_at) AS updated_at)
FROM sessions s LEFT JOIN updates USING (session_id)
