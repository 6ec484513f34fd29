SELECT * EXCLUDE (url, copy_count, last_received_at) FROM (${replay_dedup})
