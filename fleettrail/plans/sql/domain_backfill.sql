SELECT
    activity_id,
    site AS domain,
    CASE WHEN was_stored THEN 'STORED' WHEN site IS NOT NULL THEN 'URL' ELSE 'NONE' END AS origin
FROM (
    SELECT activity_id, ${site} AS site, regexp_matches(domain, ${non_space}) AS was_stored
    FROM stored_activity
)
