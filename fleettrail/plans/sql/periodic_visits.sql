WITH times AS (
    SELECT DISTINCT session_id, ${site} AS site, event_time
    FROM accepted_events
    WHERE event_type = 'NAVIGATION' AND session_id IS NOT NULL AND event_time IS NOT NULL
), gaps AS (
    SELECT *, epoch_us(event_time)::HUGEINT - epoch_us(lag(event_time) OVER (
        PARTITION BY session_id, site ORDER BY event_time)) AS gap
    FROM times WHERE site IS NOT NULL
)
SELECT
    session_id,
    site AS domain,
    count(*) AS visit_count,
    min(event_time) AS first_visit,
    sum(gap) / 1e6 / count(gap) AS mean_gap_seconds,
    sqrt(count(gap) * sum(gap * gap) - sum(gap) * sum(gap)) / sum(gap) AS gap_variation
FROM gaps
GROUP BY session_id, site
HAVING visit_count >= 10 AND gap_variation <= 0.1
