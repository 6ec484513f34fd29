SELECT
    d.key_id,
    date_trunc('minute', received_at) AS minute_start,
    count(*) FILTER (allowed) AS allowed_count,
    count(*) FILTER (NOT allowed) AS refused_count,
    min(received_at) FILTER (NOT allowed) AS first_refused_at
FROM (${rate_limit_replay}) d JOIN request_envelopes USING (request_id)
GROUP BY ALL
