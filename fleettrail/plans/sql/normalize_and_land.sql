SELECT
    event_id, event_type, event_time, user_email, directory_device_id,
    serial_number AS device_serial,
    session_id, url, domain, title,
    download_file_name, download_mime, download_danger, download_state,
    internal_ip,
    azure_client_ip AS public_ip,
    ${confidence} AS attribution_confidence,
    extension_version,
    received_at AS collector_time,
    key_id,
    regexp_extract(
        string_split(forwarded_for, ',')[1], ${non_space} || '(?s:.*' || ${non_space} || ')?'
    ) AS client_ip,
    if(event_type IN ('NAVIGATION', 'DOWNLOAD'), 'ACTIVITY', 'SESSION') AS event_category
FROM accepted_events
