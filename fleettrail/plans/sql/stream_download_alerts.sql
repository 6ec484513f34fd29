WITH downloads AS (SELECT * FROM accepted_events WHERE event_type = 'DOWNLOAD')
SELECT
    w.event_id, w.session_id, w.user_email, w.directory_device_id, w.url, w.download_danger,
    w.event_time AS warned_at,
    min(a.event_time) AS accepted_at
FROM (SELECT * FROM downloads WHERE ${is_flagged}) w
JOIN downloads a ON a.session_id = w.session_id AND a.download_danger = 'accepted'
    AND a.event_time BETWEEN w.event_time AND w.event_time + INTERVAL 60 SECOND
GROUP BY ALL
