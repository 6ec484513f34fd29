WITH once AS (
    SELECT *, event_type = 'DOWNLOAD' AND url IS NOT NULL AS is_start
    FROM accepted_events
    WHERE event_type IN ('NAVIGATION', 'DOWNLOAD')
        AND session_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY event_id = min(event_id) OVER (
        PARTITION BY session_id, event_type, event_time, url, download_state, download_danger)
), events AS (
    SELECT
        *, row_number() OVER in_order AS place, count(*) FILTER (is_start) OVER in_order AS start_no
    FROM once
    WINDOW in_order AS (PARTITION BY session_id ORDER BY event_time, event_id)
), outcomes AS (
    SELECT
        session_id, start_no,
        count(*) - 1 AS change_count,
        last(download_state ORDER BY place) FILTER (regexp_matches(download_state, ${non_space}))
            AS final_state,
        bool_or(${is_flagged}) AS was_flagged,
        count(*) FILTER (download_danger = 'accepted') > 0 AS was_accepted
    FROM events WHERE event_type = 'DOWNLOAD' GROUP BY ALL
)
SELECT
    event_id, session_id, user_email, url, download_file_name,
    change_count, final_state, was_flagged, was_accepted,
    (SELECT last(page.url ORDER BY page.place) FROM events page
        WHERE page.session_id = e.session_id AND page.place < e.place
            AND page.event_type = 'NAVIGATION') AS referrer_url
FROM events e JOIN outcomes USING (session_id, start_no)
WHERE is_start
