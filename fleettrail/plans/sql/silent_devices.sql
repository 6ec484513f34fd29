WITH contacts AS (
    SELECT directory_device_id, max(received_at) AS last_contact
    FROM (
        SELECT directory_device_id, received_at FROM accepted_events
        UNION ALL SELECT directory_device_id, created_at FROM stored_activity
    )
    WHERE ${has_device}
    GROUP BY ALL
), judged AS (
    SELECT device_key, directory_device_id, school, last_contact, CASE
        WHEN NOT ${has_device} THEN 'NO_ID'
        WHEN last_contact IS NULL THEN 'NEVER'
        WHEN last_contact + INTERVAL 168 HOUR < (SELECT max(received_at) FROM accepted_events)
            THEN 'SILENT'
    END AS reason
    FROM managed_devices LEFT JOIN contacts USING (directory_device_id)
)
SELECT * FROM judged WHERE reason IS NOT NULL
