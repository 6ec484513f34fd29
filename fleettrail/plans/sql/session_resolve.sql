WITH signals AS (SELECT *, 20 AS timeout_minutes FROM browser_signals)
SELECT
    device_key, session_no, session_id, user_email,
    any_value(start_reason) AS start_reason,
    min(signal_time) AS start_time,
    max(signal_time) AS last_time,
    count(*) AS signal_count
FROM (${signal_sessions})
WHERE signal_type <> 'SUSPEND'
GROUP BY ALL
