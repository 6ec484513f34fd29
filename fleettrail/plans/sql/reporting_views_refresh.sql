WITH activity AS (
    SELECT * FROM stored_activity UNION ALL BY NAME SELECT * FROM (${activity_append})
), merged AS (${sessions_upsert}),
sessions AS (SELECT * FROM merged)
${daily_usage}
