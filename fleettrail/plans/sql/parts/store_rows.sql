SELECT
    * REPLACE (
        coalesce(
            session_id, regexp_replace(md5('event:' || request_id || ':' || event_id), ${as_uuid})
        ) AS session_id,
        coalesce(directory_device_id, 'unknown') AS directory_device_id,
        coalesce(event_type, 'UNKNOWN') AS event_type,
        coalesce(event_time, received_at) AS event_time),
    session_id IS NULL AS session_minted,
    ${confidence} AS attribution_confidence
FROM accepted_events
