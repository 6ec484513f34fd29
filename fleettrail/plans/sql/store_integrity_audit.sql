SELECT 'DUPLICATE_DEVICE' AS finding, directory_device_id AS key_value, count(*) AS row_count
FROM managed_devices WHERE ${has_device} GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'ORPHAN_ACTIVITY', session_id, count(*)
FROM stored_activity ANTI JOIN stored_sessions USING (session_id) GROUP BY ALL
UNION ALL
SELECT 'EMPTY_SESSION', session_id, 1
FROM stored_sessions ANTI JOIN stored_activity USING (session_id)
UNION ALL
SELECT 'DEVICE_MISMATCH', session_id, count(*)
FROM stored_sessions s JOIN stored_activity a USING (session_id)
WHERE a.directory_device_id <> s.directory_device_id
    AND 'unknown' NOT IN (a.directory_device_id, s.directory_device_id)
GROUP BY ALL
