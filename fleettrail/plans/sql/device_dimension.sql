WITH observations AS (
    SELECT *, row_number() OVER (ORDER BY received_at, event_id) AS place FROM accepted_events
)
${last_known}
