WITH events AS (
    SELECT *, first(key_id) OVER (
        PARTITION BY directory_device_id ORDER BY received_at DESC, event_id DESC) AS current_key
    FROM accepted_events WHERE ${has_device}
), successors AS (
    SELECT key_id, current_key AS successor_key_id
    FROM events WHERE current_key <> key_id
    GROUP BY key_id, current_key
    QUALIFY row_number() OVER (
        PARTITION BY key_id ORDER BY count(DISTINCT directory_device_id) DESC, current_key) = 1
)
SELECT
    key_id,
    count(DISTINCT directory_device_id) AS devices_seen,
    count(DISTINCT directory_device_id) FILTER (current_key = key_id) AS devices_current,
    count(DISTINCT directory_device_id) FILTER (current_key <> key_id) AS devices_moved,
    successor_key_id,
    min(received_at) AS first_used,
    max(received_at) AS last_used
FROM events LEFT JOIN successors USING (key_id)
GROUP BY ALL
