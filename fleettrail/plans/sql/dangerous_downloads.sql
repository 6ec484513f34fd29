SELECT
    event_id,
    row_number() OVER (ORDER BY event_time DESC NULLS LAST, event_id) AS recency_rank,
    event_time, user_email, directory_device_id, session_id, url,
    ${site} AS domain,
    download_file_name, download_mime, download_danger, download_state
FROM accepted_events
WHERE event_type = 'DOWNLOAD' AND ${is_flagged}
