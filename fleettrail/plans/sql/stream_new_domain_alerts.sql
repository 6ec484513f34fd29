SELECT site AS domain, event_id, received_at, event_time, user_email, directory_device_id
FROM (SELECT *, ${site} AS site FROM accepted_events WHERE event_type = 'NAVIGATION')
ANTI JOIN (SELECT ${site} AS site FROM stored_activity WHERE event_type = 'NAVIGATION') USING (site)
WHERE site IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site ORDER BY received_at, event_id) = 1
