WITH events AS (
    SELECT device.directory_device_id AS directory_device_id,
           coalesce(observed_at, received_at) AS event_time,
           nullif(device.user_email, '') AS user_email,
           max(device.serial_number) AS serial_number, count(*) AS copies
    FROM legacy_events GROUP BY ALL
), marked AS (
    SELECT *, lag(event_time) OVER by_time IS NULL
        OR user_email IS DISTINCT FROM lag(user_email) OVER by_time
        OR epoch_us(event_time) - epoch_us(lag(event_time) OVER by_time) > 1200000000 AS opens
    FROM events WHERE ${has_device}
    WINDOW by_time AS (PARTITION BY directory_device_id ORDER BY event_time, user_email NULLS FIRST)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY directory_device_id ORDER BY event_time, user_email NULLS FIRST) AS session_no
    FROM marked
)
SELECT
    directory_device_id, session_no,
    regexp_replace(md5(concat_ws(
        ':', 'legacy-session', directory_device_id, session_no, epoch_us(min(event_time))
    )), ${as_uuid}) AS session_id,
    user_email, max(serial_number) AS device_serial,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time,
    sum(copies)::BIGINT AS event_count
FROM numbered GROUP BY directory_device_id, session_no, user_email
