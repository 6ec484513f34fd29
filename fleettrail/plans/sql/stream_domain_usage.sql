WITH activity AS (${store_rows})
${domain_usage}
