WITH signals AS (SELECT *, 20 AS timeout_minutes FROM browser_signals)
SELECT * FROM (${signal_events})
