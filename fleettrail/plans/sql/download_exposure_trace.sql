WITH RECURSIVE contacts AS (
    SELECT *, event_type = 'DOWNLOAD' AND download_danger = 'accepted' AS is_source
    FROM accepted_events
    WHERE event_time IS NOT NULL AND ${has_user} AND ${has_device}
        AND directory_device_id <> 'unknown'
), links (from_type, from_id, to_type, to_id, event_time) AS MATERIALIZED (
    SELECT 'USER', user_email, 'DEVICE', directory_device_id, event_time FROM contacts
    UNION
    SELECT 'DEVICE', directory_device_id, 'USER', user_email, event_time FROM contacts
), exposures (node_type, node_id, exposed_at, is_source) AS (
    SELECT 'DEVICE', directory_device_id, event_time, true FROM contacts WHERE is_source
    UNION
    SELECT to_type, to_id, min(event_time), false
    FROM exposures
    JOIN links ON from_type = node_type AND from_id = node_id AND event_time >= exposed_at
    GROUP BY to_type, to_id
)
SELECT node_type, node_id, min(exposed_at) AS exposed_at, bool_or(is_source) AS is_source
FROM exposures
GROUP BY ALL
