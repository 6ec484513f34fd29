SELECT
    timezone('UTC', received_at)::DATE AS received_date,
    extension_version,
    count(*) FILTER (confidence = 'HIGH') AS high_count,
    count(*) FILTER (confidence = 'MEDIUM') AS medium_count,
    count(*) FILTER (confidence = 'LOW') AS low_count,
    count(*) FILTER (NOT ${has_user}) AS no_user_count,
    count(*) FILTER (NOT ${has_device}) AS no_device_count,
    count(*) FILTER (session_id IS NULL) AS no_session_count,
    high_count / count(*) AS high_share
FROM (SELECT *, ${confidence} AS confidence FROM accepted_events)
GROUP BY 1, 2
