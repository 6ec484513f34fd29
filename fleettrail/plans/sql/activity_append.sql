SELECT
    event_id, session_id, session_minted, directory_device_id, user_email, event_type, event_time,
    url, domain, title, download_file_name, download_mime, download_danger, download_state,
    internal_ip,
    azure_client_ip AS public_ip,
    request_id AS correlation_id,
    received_at AS created_at
FROM (${store_rows})
