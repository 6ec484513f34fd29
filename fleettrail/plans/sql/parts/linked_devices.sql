-- Reads the relation `links`; gives each device the smallest one that a chain joins it to.
WITH RECURSIVE reach (device, other) AS (
    SELECT device, device FROM links
    UNION
    SELECT reach.device, pairs.other
    FROM reach
    JOIN (SELECT DISTINCT a.device, b.device AS other FROM links a JOIN links b USING (via)) pairs
        ON pairs.device = reach.other
)
SELECT device, min(other) AS smallest FROM reach GROUP BY device
