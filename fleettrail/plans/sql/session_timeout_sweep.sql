WITH timeouts AS (SELECT unnest([5, 10, 20, 30, 60, 120, 240]) AS timeout_minutes),
signals AS (
    SELECT *, unnest((SELECT list(timeout_minutes) FROM timeouts)) AS timeout_minutes
    FROM browser_signals
), sessions AS (
    SELECT
        timeout_minutes,
        count(*) AS signal_count,
        epoch_us(max(signal_time)) - epoch_us(min(signal_time)) AS micros
    FROM (${signal_sessions})
    WHERE signal_type <> 'SUSPEND'
    GROUP BY timeout_minutes, device_key, session_no
)
SELECT
    timeout_minutes,
    count(signal_count) AS session_count,
    count(*) FILTER (signal_count = 1) AS single_signal_count,
    sum(micros) / 1e6 / count(micros) AS mean_seconds,
    max(micros) / 1e6 AS max_seconds
FROM timeouts LEFT JOIN sessions USING (timeout_minutes)
GROUP BY ALL
