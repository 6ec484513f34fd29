WITH links AS (
    SELECT DISTINCT
        directory_device_id AS device,
        CASE WHEN regexp_matches(serial_number, ${non_space}) THEN serial_number END AS via
    FROM (
        SELECT directory_device_id, serial_number FROM accepted_events
        UNION SELECT directory_device_id, device_serial FROM stored_sessions
        UNION SELECT directory_device_id, serial_number FROM managed_devices
    )
    WHERE ${has_device} AND directory_device_id <> 'unknown'
), devices AS (${linked_devices}),
sizes AS (
    SELECT smallest, count(DISTINCT device) AS id_count, count(DISTINCT via) AS serial_count
    FROM links JOIN devices USING (device) GROUP BY ALL
)
SELECT device AS directory_device_id, smallest AS canonical_id, id_count, serial_count
FROM devices JOIN sizes USING (smallest)
