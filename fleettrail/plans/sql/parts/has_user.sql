coalesce(regexp_matches(user_email, ${non_space}), false)
