SELECT
    signal_id,
    nullif(regexp_extract(ice_candidate, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+'), '') AS internal_ip,
    CASE
        WHEN internal_ip IS NULL THEN 'UNAVAILABLE'
        WHEN internal_ip LIKE '10.%' OR internal_ip LIKE '192.168.%' THEN 'HIGH'
        WHEN regexp_extract(internal_ip, '^172\.([0-9][0-9])\.', 1) BETWEEN '16' AND '31' THEN 'HIGH'
        ELSE 'LOW'
    END AS internal_ip_confidence
FROM browser_signals
