WITH timed AS (
    SELECT *, timezone('UTC', min(received_at) OVER (PARTITION BY request_id))::TIME AS clock
    FROM accepted_events
), judged AS (
    SELECT *, clock >= TIME '14:30:00' AND clock < TIME '16:00:00' AS missed FROM timed
)
SELECT
    timezone('UTC', received_at)::DATE AS landing_date, key_id,
    count(*) AS normalized_count,
    count(*) FILTER (NOT missed) AS hunting_before,
    count(*) FILTER (missed) AS restored_count,
    count(*) AS hunting_after,
    min(received_at) FILTER (missed) AS gap_start,
    max(received_at) FILTER (missed) AS gap_end
FROM judged GROUP BY ALL
