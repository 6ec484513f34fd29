WITH activity AS (SELECT * FROM stored_activity)
${domain_usage}
