SELECT
    session_id,
    min(event_time) FILTER (event_type = 'SESSION_START') AS start_time,
    min(event_time) FILTER (event_type = 'LOGIN') AS login_time,
    max(event_time) FILTER (event_type = 'LOGOUT') AS logout_time,
    max(event_time) FILTER (event_type IN ('SESSION_END', 'LOGOUT')) AS end_time,
    max(event_time) FILTER (${is_live}) AS last_live_time,
    if(start_time IS NULL,
        if(end_time IS NULL, 'NO_MARKERS', 'NO_START'),
        if(end_time IS NULL, 'OPEN', 'COMPLETE')) AS lifecycle
FROM accepted_events
WHERE session_id IS NOT NULL
GROUP BY session_id
