WITH activity AS (
    SELECT * REPLACE (coalesce(directory_device_id, 'unknown') AS directory_device_id)
    FROM (${emit_device_events})
), sessions AS (SELECT DISTINCT session_id, serial_number AS device_serial FROM activity)
${daily_usage}
