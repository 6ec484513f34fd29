SELECT
    session_id, user_email, directory_device_id,
    (epoch_us((SELECT max(last_seen) FROM stored_sessions)) - epoch_us(last_seen)) / 1e6
        AS idle_seconds,
    coalesce(
        (SELECT max(event_time) FROM stored_activity a
            WHERE a.session_id = s.session_id AND ${is_live}),
        last_seen) AS ended_at
FROM stored_sessions s
WHERE is_active AND last_seen + INTERVAL 20 MINUTE < (SELECT max(last_seen) FROM stored_sessions)
