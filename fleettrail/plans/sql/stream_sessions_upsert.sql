${sessions_upsert}
