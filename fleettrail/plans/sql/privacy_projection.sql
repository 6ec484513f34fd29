SELECT
    event_id, event_type, event_time, session_id, user_email, directory_device_id, serial_number,
    internal_ip, org_unit, school, url, domain,
    if(collect_titles IS false, NULL, e.title) AS title,
    collect_titles IS false AND e.title IS NOT NULL AS title_redacted,
    download_file_name, download_mime, download_danger, download_state
FROM accepted_events e LEFT JOIN device_policies USING (key_id)
