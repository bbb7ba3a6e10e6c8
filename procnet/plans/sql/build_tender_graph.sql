-- Bidders to the tenders they entered, and partners to the bidding establishments they own.
WITH b AS (SELECT regexp_replace(supplier_id, '[^0-9]', '', 'g') AS bidder, tender_id, is_winner FROM bids),
p AS (SELECT company_root, CASE WHEN partner_type = 'PJ' THEN nullif(regexp_replace(partner_id, '[^0-9]', '', 'g'), '')
                                ELSE partner_id || '|' || upper(trim(partner_name, E' \t\n\r\f\v')) END AS owner
      FROM partners)
SELECT bidder AS src, 'PARTICIPATED' AS rel, tender_id AS dst, count(*) FILTER (WHERE is_winner) > 0 AS won
FROM b WHERE bidder <> '' GROUP BY bidder, tender_id
UNION ALL
SELECT DISTINCT owner, 'PARTNER_OF', bidder, CAST(NULL AS BOOLEAN)
FROM p JOIN b ON company_root = substr(bidder, 1, 8) AND length(bidder) = 14
WHERE owner IS NOT NULL
