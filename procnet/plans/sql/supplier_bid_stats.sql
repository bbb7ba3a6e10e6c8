WITH b AS (SELECT DISTINCT tender_id, agency_id,
                  regexp_replace(supplier_id, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS supplier_id,
                  tender_date, bid_value, is_winner FROM bids)
SELECT supplier_id, CAST(count(DISTINCT tender_id) AS BIGINT) AS tenders,
       CAST(count(DISTINCT tender_id) FILTER (WHERE is_winner) AS BIGINT) AS wins,
       CAST(count(DISTINCT tender_id) FILTER (WHERE is_winner) AS DOUBLE) / count(DISTINCT tender_id) AS win_rate,
       CAST(count(DISTINCT agency_id) AS BIGINT) AS agencies,
       CAST(sum(bid_value) FILTER (WHERE is_winner) AS DECIMAL(28,2)) AS winning_value
FROM b GROUP BY supplier_id
