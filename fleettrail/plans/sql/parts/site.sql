lower(CASE
    WHEN regexp_matches(domain, ${non_space}) THEN domain
    ELSE nullif(regexp_replace(regexp_replace(
        regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1),
        '(?s)^.*@', ''), ':[0-9]*$', ''), '')
END)
