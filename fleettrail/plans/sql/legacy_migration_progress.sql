WITH old AS (
    SELECT device.directory_device_id AS directory_device_id,
           count(*) AS events, max(received_at) AS last_legacy_at
    FROM legacy_events
    GROUP BY ALL
), new AS (
    SELECT directory_device_id, count(*) AS events, min(received_at) AS first_current_at
    FROM accepted_events
    GROUP BY ALL
)
SELECT directory_device_id,
       coalesce(old.events, 0) AS legacy_count, coalesce(new.events, 0) AS current_count,
       last_legacy_at, first_current_at,
       CASE WHEN new.events IS NULL THEN 'LEGACY_ONLY'
            WHEN old.events IS NULL THEN 'CURRENT_ONLY'
            WHEN last_legacy_at < first_current_at THEN 'MOVED'
            ELSE 'BOTH' END AS stage
FROM old FULL JOIN new USING (directory_device_id)
WHERE ${has_device}
