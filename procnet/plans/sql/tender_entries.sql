-- One row per (tender, trimmed bidder): won any of its rows; tender date = earliest bid date.
WITH b AS (SELECT DISTINCT tender_id, agency_id,
                  regexp_replace(supplier_id, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS supplier_id,
                  tender_date, bid_value, is_winner FROM bids)
SELECT e.tender_id, e.supplier_id, e.won, d.tender_date
FROM (SELECT tender_id, supplier_id, bool_or(is_winner) AS won FROM b GROUP BY 1, 2) e
JOIN (SELECT tender_id, min(tender_date) AS tender_date FROM b GROUP BY 1) d USING (tender_id)
