-- A level counts microseconds of refill, 100,000 to the token.
WITH RECURSIVE requests AS MATERIALIZED (
    SELECT
        request_id, key_id, epoch_us(received_at) AS micros,
        row_number() OVER (PARTITION BY key_id ORDER BY received_at, request_id) AS turn
    FROM request_envelopes
    WHERE regexp_matches(key_id, ${non_space})
        AND regexp_matches(ts_header, ${non_space})
        AND regexp_matches(signature, ${non_space})
), replayed AS (
    SELECT *, 3000000::BIGINT AS level FROM requests WHERE turn = 1
    UNION ALL
    SELECT r.*, least(3000000, b.level - if(b.level >= 100000, 100000, 0) + r.micros - b.micros)
    FROM replayed b JOIN requests r ON r.key_id = b.key_id AND r.turn = b.turn + 1
)
SELECT
    request_id, key_id,
    level >= 100000 AS allowed,
    greatest(level // 100000 - 1, 0)::INTEGER AS tokens_left
FROM replayed
