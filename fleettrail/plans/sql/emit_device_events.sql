WITH signals AS (
    SELECT
        s.*,
        d.* EXCLUDE (device_key),
        p.collect_titles,
        least(greatest(coalesce(p.inactivity_timeout_minutes, 20), 5), 240) AS timeout_minutes
    FROM browser_signals s
    LEFT JOIN managed_devices d USING (device_key)
    LEFT JOIN device_policies p USING (key_id)
)
SELECT
    e.* REPLACE (nullif(e.event_type, '') AS event_type),
    nullif(s.directory_device_id, '') AS directory_device_id,
    nullif(s.serial_number, '') AS serial_number,
    nullif(s.org_unit, '') AS org_unit,
    nullif(s.school, '') AS school,
    nullif(s.extension_version, '') AS extension_version,
    address.internal_ip,
    address.internal_ip_confidence,
    content.url,
    CASE WHEN s.collect_titles IS NOT false THEN nullif(content.title, '') END AS title,
    content.download_file_name,
    nullif(content.download_mime, '') AS download_mime,
    nullif(content.download_danger, '') AS download_danger,
    nullif(content.download_state, '') AS download_state
FROM (${signal_events}) e
JOIN signals s ON s.signal_id = e.signal_id
JOIN (${internal_ip_classify}) address ON address.signal_id = e.signal_id
LEFT JOIN (SELECT *, 5 AS step FROM browser_signals WHERE signal_type <> 'SUSPEND') content
    ON content.signal_id = e.signal_id AND content.step = e.step
