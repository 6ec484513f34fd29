SELECT
    rank() OVER (ORDER BY time_generated DESC) AS recency_rank,
    time_generated, event_type, device.user_email, device.directory_device_id,
    coalesce(payload, '{}') AS payload_json
FROM (SELECT *, coalesce(observed_at, received_at) AS time_generated FROM legacy_events)
WHERE time_generated + INTERVAL 30 MINUTE > (SELECT max(received_at) FROM legacy_events)
