SELECT
    session_id, s.directory_device_id, s.device_serial, s.user_email, s.session_start_time,
    max(event_time) FILTER (event_type IN ('SESSION_END', 'LOGOUT')) AS session_end_time,
    min(event_time) FILTER (event_type = 'LOGIN') AS login_time,
    max(event_time) FILTER (event_type = 'LOGOUT') AS logout_time,
    s.internal_ip, s.public_ip, s.attribution_confidence
FROM stored_sessions s LEFT JOIN stored_activity USING (session_id)
GROUP BY ALL
