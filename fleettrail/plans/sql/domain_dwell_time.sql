WITH live AS (
    SELECT
        *,
        count(*) FILTER (event_type = 'NAVIGATION') OVER in_order AS page_no,
        epoch_us(lead(event_time) OVER in_order) - epoch_us(event_time) AS gap
    FROM stored_activity
    WHERE ${is_live}
    WINDOW in_order AS (PARTITION BY session_id ORDER BY event_time, activity_id)
), pages AS (
    SELECT
        user_email, event_type, ${site} AS site,
        sum(if(gap <= 1200000000, gap, 0)) OVER (PARTITION BY session_id, page_no) AS micros
    FROM live
)
SELECT user_email, site AS domain, count(*) AS visit_count, sum(micros) / 1e6 AS dwell_seconds
FROM pages
WHERE event_type = 'NAVIGATION' AND ${has_user} AND site IS NOT NULL
GROUP BY ALL
