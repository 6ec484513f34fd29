WITH spans AS (
    SELECT
        school, timezone('UTC', event_time)::DATE AS usage_date, session_id,
        min(event_time) AS start_time, max(event_time) AS end_time
    FROM accepted_events
    WHERE ${is_live} AND session_id IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT a.*, count(*) AS in_use
    FROM spans a
    JOIN spans b ON a.school IS NOT DISTINCT FROM b.school AND a.usage_date = b.usage_date
        AND a.start_time BETWEEN b.start_time AND b.end_time
    GROUP BY ALL
)
SELECT
    school, usage_date,
    count(*) AS session_count,
    max(in_use) AS peak_sessions,
    first(start_time ORDER BY in_use DESC, start_time) AS peak_time
FROM starts
GROUP BY ALL
