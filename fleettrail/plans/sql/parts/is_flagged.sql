coalesce(
    regexp_matches(download_danger, ${non_space}) AND download_danger NOT IN ('safe', 'accepted'),
    false)
