-- Reads the relation `signals`: browser signals with a column `timeout_minutes`.
WITH looked_back AS (
    SELECT
        * REPLACE (nullif(user_email, '') AS user_email),
        lag(signal_type) OVER in_order AS last_type,
        lag(CASE WHEN signal_type <> 'SUSPEND'
            THEN {'seen': signal_time, 'email': nullif(user_email, '')} END IGNORE NULLS
        ) OVER in_order AS last_use
    FROM signals
    WINDOW in_order AS (PARTITION BY timeout_minutes, device_key ORDER BY signal_time, signal_id)
), reasoned AS (
    SELECT *, CASE
        WHEN signal_type = 'SUSPEND' THEN NULL
        WHEN last_use IS NULL THEN 'FIRST'
        WHEN last_use.email IS DISTINCT FROM user_email THEN 'USER_CHANGE'
        WHEN last_type = 'SUSPEND' THEN 'SUSPEND'
        WHEN signal_time > last_use.seen + to_minutes(timeout_minutes) THEN 'TIMEOUT'
    END AS start_reason
    FROM looked_back
), numbered AS (
    SELECT *, count(start_reason) OVER (
        PARTITION BY timeout_minutes, device_key ORDER BY signal_time, signal_id) AS session_no
    FROM reasoned
)
SELECT *, regexp_replace(
    max(md5(concat_ws(':', 'session', device_key, signal_id, epoch_us(signal_time))))
        FILTER (start_reason IS NOT NULL)
        OVER (PARTITION BY timeout_minutes, device_key, session_no),
    ${as_uuid}) AS session_id
FROM numbered
