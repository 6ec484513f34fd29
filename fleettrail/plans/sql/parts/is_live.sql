(event_type IN ('NAVIGATION', 'DOWNLOAD', 'HEARTBEAT') AND event_time IS NOT NULL)
