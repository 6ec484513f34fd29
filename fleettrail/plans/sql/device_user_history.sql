WITH events AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY directory_device_id ORDER BY event_time, event_id) AS place,
        row_number() OVER (
            PARTITION BY directory_device_id, user_email ORDER BY event_time, event_id) AS own_place
    FROM accepted_events
    WHERE event_time IS NOT NULL AND ${has_device} AND ${has_user}
)
SELECT
    directory_device_id,
    row_number() OVER in_order AS period_no,
    user_email,
    min(event_time) AS valid_from,
    lead(min(event_time)) OVER in_order AS valid_to,
    max(event_time) AS last_seen,
    count(*) AS event_count
FROM events
GROUP BY directory_device_id, user_email, place - own_place
WINDOW in_order AS (PARTITION BY directory_device_id ORDER BY min(place))
