WITH gaps AS (
    SELECT *, signal_time > lag(signal_time) OVER (
        PARTITION BY device_key ORDER BY signal_time) + INTERVAL 20 MINUTE AS opens
    FROM browser_signals
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_key ORDER BY signal_time) AS run
    FROM gaps
)
SELECT
    device_key,
    min(signal_time) AS start_time,
    max(signal_time) AS last_time,
    count(*) AS signal_count,
    count(DISTINCT user_email) FILTER (${has_user}) AS user_count
FROM numbered
GROUP BY device_key, run
