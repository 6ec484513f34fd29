SELECT
    user_email,
    site AS domain,
    row_number() OVER (PARTITION BY user_email ORDER BY max(event_time) DESC, site)::INTEGER
        AS recency_rank,
    max(event_time) AS last_visit,
    count(*) AS visit_count
FROM (SELECT user_email, event_type, event_time, ${site} AS site FROM accepted_events)
WHERE event_type = 'NAVIGATION' AND ${has_user} AND site IS NOT NULL
    AND event_time <= (SELECT max(received_at) FROM accepted_events)
GROUP BY user_email, site
QUALIFY recency_rank <= 10
