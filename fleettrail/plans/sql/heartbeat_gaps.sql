WITH gaps AS (
    SELECT
        session_id,
        event_time AS gap_start,
        lead(event_time) OVER (PARTITION BY session_id ORDER BY event_time) AS gap_end
    FROM accepted_events
    WHERE event_type = 'HEARTBEAT' AND session_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    *,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 300000000 - 1 AS missed_beats,
    (SELECT count(*) FROM accepted_events e
        WHERE e.session_id = g.session_id AND event_type IN ('NAVIGATION', 'DOWNLOAD')
            AND event_time > gap_start AND event_time < gap_end) AS events_in_gap
FROM gaps g
WHERE gap_end >= gap_start + INTERVAL 600 SECOND
