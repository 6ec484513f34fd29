WITH links AS (
    SELECT DISTINCT directory_device_id AS device, user_email AS via
    FROM accepted_events
    WHERE ${has_user} AND ${has_device} AND directory_device_id <> 'unknown'
), devices AS (${linked_devices}),
nodes AS (
    SELECT 'DEVICE' AS node_type, device AS node_id, smallest AS component_id FROM devices
    UNION
    SELECT 'USER', via, smallest FROM links JOIN devices USING (device)
)
SELECT
    *,
    count(*) FILTER (node_type = 'USER') OVER (PARTITION BY component_id) AS user_count,
    count(*) FILTER (node_type = 'DEVICE') OVER (PARTITION BY component_id) AS device_count
FROM nodes
