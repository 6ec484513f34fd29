coalesce(regexp_matches(directory_device_id, ${non_space}), false)
