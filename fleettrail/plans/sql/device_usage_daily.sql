WITH activity AS (SELECT * FROM stored_activity), sessions AS (SELECT * FROM stored_sessions)
${daily_usage}
