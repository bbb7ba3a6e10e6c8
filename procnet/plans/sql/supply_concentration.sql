WITH per AS (SELECT agency_id, supplier_id, count(*) AS contracts, sum(total_value) AS spend
             FROM graph_contracts GROUP BY 1, 2),
tot AS (SELECT agency_id, sum(total_value) AS total FROM graph_contracts GROUP BY 1)
SELECT p.agency_id, p.supplier_id, CAST(p.contracts AS BIGINT) AS contracts,
       CAST(p.spend AS DECIMAL(28,2)) AS spend,
       CASE WHEN t.total <> 0 THEN CAST(p.spend AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share,
       CAST(1 + (SELECT count(*) FROM per q WHERE q.agency_id = p.agency_id AND q.spend > p.spend) AS INTEGER) AS rank
FROM per p JOIN tot t USING (agency_id)
