WITH observations AS (
    SELECT *, row_number() OVER (ORDER BY received_at, event_id) AS place FROM accepted_events
    UNION ALL BY NAME
    SELECT
        directory_device_id, org_unit, school, internal_ip, user_email,
        device_serial AS serial_number,
        public_ip AS azure_client_ip,
        session_start_time AS received_at,
        -row_number() OVER (ORDER BY session_start_time DESC, session_id DESC) AS place
    FROM stored_sessions
)
${last_known}
