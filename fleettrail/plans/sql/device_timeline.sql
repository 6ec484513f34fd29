SELECT
    event_id, directory_device_id,
    row_number() OVER in_order AS step_no,
    timeline_time,
    (epoch_us(timeline_time) - epoch_us(lag(timeline_time) OVER in_order)) / 1e6 AS gap_seconds,
    event_type, session_id, user_email, url, download_file_name, internal_ip,
    azure_client_ip AS public_ip
FROM (SELECT *, coalesce(event_time, received_at) AS timeline_time FROM accepted_events)
WHERE ${has_device}
WINDOW in_order AS (PARTITION BY directory_device_id ORDER BY timeline_time, event_id)
