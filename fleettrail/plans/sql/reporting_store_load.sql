WITH checked AS (
    SELECT
        *,
        NOT bool_or(
            event_id IN (SELECT event_id FROM (${constraint_quarantine}) WHERE rule = 'TOO_LONG')
        ) OVER (PARTITION BY request_id ORDER BY received_at, event_id) AS is_stored
    FROM (${store_rows})
), events AS (
    SELECT
        *,
        is_stored
            AND session_id NOT IN (SELECT session_id FROM stored_sessions)
            AND row_number() OVER (
                PARTITION BY session_id, is_stored ORDER BY received_at, event_id) = 1 AS creates
    FROM checked
)
SELECT
    request_id,
    count(*) AS event_count,
    count(*) FILTER (is_stored) AS stored_count,
    count(*) FILTER (creates) AS sessions_created,
    if(bool_and(is_stored), 2 * count(*), 0) AS sql_writes,
    if(bool_and(is_stored), NULL, 'WRITE_FAILED') AS error_code
FROM events
GROUP BY ALL
