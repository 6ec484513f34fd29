SELECT
    session_id, user_email, directory_device_id, device_serial,
    (SELECT min(event_time) FROM stored_activity a
        WHERE a.session_id = s.session_id AND event_type = 'LOGIN') AS login_time,
    last_seen, internal_ip, public_ip, attribution_confidence, org_unit, school
FROM stored_sessions s
WHERE is_active
