-- Reads the relation `signals`: browser signals with a column `timeout_minutes`.
WITH assigned AS (${signal_sessions}),
steps AS (
    SELECT *, 1 AS step, 'SESSION_END' AS event_type, session_no - 1 AS of_session
    FROM assigned WHERE start_reason IS NOT NULL
    UNION ALL
    SELECT *, 2, 'LOGOUT', session_no - 1 FROM assigned WHERE start_reason = 'USER_CHANGE'
    UNION ALL
    SELECT *, 3, 'SESSION_START', session_no FROM assigned WHERE start_reason IS NOT NULL
    UNION ALL
    SELECT *, 4, 'LOGIN', session_no
    FROM assigned WHERE start_reason IS NOT NULL AND user_email IS NOT NULL
    UNION ALL
    SELECT *, 5, if(signal_type = 'SUSPEND', 'SESSION_END', signal_type), session_no FROM assigned
)
SELECT
    e.signal_id, e.step, e.device_key, s.session_no, s.session_id, e.event_type,
    e.signal_time AS event_time, e.user_email
FROM steps e
JOIN assigned s
    ON s.device_key = e.device_key AND s.session_no = e.of_session AND s.start_reason IS NOT NULL
