CASE
    WHEN ${has_user} AND ${has_device} AND session_id IS NOT NULL THEN 'HIGH'
    WHEN ${has_user} AND regexp_matches(serial_number, ${non_space}) THEN 'MEDIUM'
    ELSE 'LOW'
END
