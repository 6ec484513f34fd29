WITH visits AS (
    SELECT user_email, event_time, ${site} AS site
    FROM (SELECT * FROM accepted_events UNION ALL BY NAME SELECT * FROM stored_activity)
    WHERE event_type = 'NAVIGATION' AND event_time <= (SELECT max(received_at) FROM accepted_events)
)
SELECT
    site AS domain,
    min(event_time) AS first_visit,
    max(event_time) AS last_visit,
    count(*) AS visit_count,
    count(DISTINCT user_email) FILTER (${has_user}) AS user_count
FROM visits
WHERE site IS NOT NULL
GROUP BY site
HAVING first_visit + INTERVAL 24 HOUR > (SELECT max(received_at) FROM accepted_events)
