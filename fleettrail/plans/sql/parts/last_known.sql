-- Reads the relation `observations`, ordered by its column `place`.
SELECT
    coalesce(directory_device_id, 'unknown') AS directory_device_id,
    any_value(serial_number ORDER BY place DESC) AS device_serial,
    any_value(org_unit ORDER BY place DESC) AS org_unit,
    any_value(school ORDER BY place DESC) AS school,
    'ChromeOS' AS device_type,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen,
    any_value(internal_ip ORDER BY place DESC) AS last_internal_ip,
    any_value(azure_client_ip ORDER BY place DESC) AS last_public_ip,
    any_value(user_email ORDER BY place DESC) AS last_user_email
FROM observations
GROUP BY 1
