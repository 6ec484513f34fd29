WITH activity AS (
    SELECT a.*, s.school, s.org_unit, timezone('UTC', event_time)::DATE AS usage_date
    FROM stored_activity a LEFT JOIN stored_sessions s USING (session_id)
)
SELECT
    CASE grouping(school, org_unit, usage_date)
        WHEN 0 THEN 'DAY' WHEN 1 THEN 'UNIT' WHEN 3 THEN 'SCHOOL' ELSE 'ALL'
    END AS level,
    school, org_unit, usage_date,
    count(DISTINCT user_email) FILTER (${has_user}) AS user_count,
    count(DISTINCT nullif(directory_device_id, 'unknown')) AS device_count,
    count(DISTINCT session_id) AS session_count,
    count(*) FILTER (event_type = 'NAVIGATION') AS navigation_count,
    count(*) FILTER (event_type = 'DOWNLOAD') AS download_count
FROM activity
GROUP BY ROLLUP (school, org_unit, usage_date)
HAVING count(*) > 0
