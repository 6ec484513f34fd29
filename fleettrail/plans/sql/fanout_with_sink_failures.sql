WITH requests AS (
    SELECT request_id, count(*) AS n, timezone('UTC', min(received_at))::TIME AS clock
    FROM accepted_events GROUP BY ALL
), judged AS (
    SELECT
        *,
        clock >= TIME '14:00:00' AND clock < TIME '15:00:00' AS reporting_down,
        clock >= TIME '14:30:00' AND clock < TIME '16:00:00' AS hunting_down
    FROM requests
)
SELECT
    request_id, n AS accepted, n AS raw_writes, n AS normalized_writes,
    if(reporting_down, 0, 2 * n) AS sql_writes,
    if(hunting_down, 0, n) AS hunting_writes,
    if(reporting_down, ['SQL:WRITE_FAILED'], [])
        || if(hunting_down, ['Sentinel:INGEST_FAILED'], []) AS errors
FROM judged
