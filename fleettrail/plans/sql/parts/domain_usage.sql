-- Reads the relation `activity`.
SELECT
    timezone('UTC', event_time)::DATE AS usage_date,
    user_email,
    ${site} AS domain,
    count(*) AS visit_count,
    count(DISTINCT directory_device_id) AS device_count,
    min(event_time) AS first_visit,
    max(event_time) AS last_visit
FROM activity
WHERE event_type = 'NAVIGATION'
GROUP BY 1, 2, 3
