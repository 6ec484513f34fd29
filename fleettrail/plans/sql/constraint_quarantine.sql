WITH limits (column_name, longest) AS (
    VALUES ('url', 2048), ('title', 1024), ('domain', 512), ('download_file_name', 512),
        ('user_email', 320), ('download_mime', 256), ('org_unit', 256), ('school', 256),
        ('directory_device_id', 128), ('serial_number', 128), ('download_danger', 64),
        ('download_state', 64), ('internal_ip', 64), ('azure_client_ip', 64),
        ('extension_version', 64), ('event_type', 32)
), cells AS (
    SELECT event_id, column_name, content,
        length(content) + len(regexp_extract_all(content, '[\x{10000}-\x{10FFFF}]')) AS units
    FROM (
        SELECT * EXCLUDE (received_at) REPLACE (event_time::VARCHAR AS event_time)
        FROM accepted_events
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (event_id))))
)
SELECT event_id, column_name, 'TOO_LONG' AS rule, units::INTEGER AS actual_length
FROM cells JOIN limits USING (column_name)
WHERE units > longest
UNION ALL
SELECT event_id, column_name, 'REQUIRED', NULL
FROM cells
WHERE content IS NULL
    AND column_name IN ('session_id', 'directory_device_id', 'event_type', 'event_time')
