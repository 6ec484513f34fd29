WITH events AS (
    SELECT *, timezone('UTC', received_at)::DATE AS received_date
    FROM accepted_events
    WHERE ${has_device} AND regexp_matches(extension_version, ${non_space})
), days AS (
    SELECT unnest(generate_series(min(received_date), max(received_date), INTERVAL 1 DAY))::DATE
        AS report_date
    FROM events
), held AS (
    SELECT report_date, extension_version, received_date
    FROM days JOIN events ON received_date <= report_date
    QUALIFY row_number() OVER (
        PARTITION BY report_date, directory_device_id ORDER BY received_at DESC, event_id DESC) = 1
)
SELECT
    report_date, extension_version,
    count(*) AS device_count,
    count(*) FILTER (received_date = report_date) AS reporting_count
FROM held
GROUP BY ALL
