SELECT
    user_email,
    count(DISTINCT directory_device_id) AS device_count,
    list_sort(list(DISTINCT directory_device_id)) AS devices,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM accepted_events
WHERE ${has_user} AND ${has_device}
GROUP BY user_email
HAVING device_count >= 2
