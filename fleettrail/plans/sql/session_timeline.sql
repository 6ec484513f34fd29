SELECT
    activity_id, session_id,
    row_number() OVER (PARTITION BY session_id ORDER BY event_time, activity_id) AS step_no,
    user_email, directory_device_id, event_type, event_time, url, domain, title,
    download_file_name, download_danger
FROM stored_activity
