WITH per AS (SELECT agency_id, supplier_id, sum(total_value) AS spend FROM graph_contracts GROUP BY 1, 2),
tot AS (SELECT agency_id, sum(total_value) AS total FROM graph_contracts GROUP BY 1),
sh AS (SELECT p.agency_id, CASE WHEN t.total <> 0 THEN CAST(p.spend AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
       FROM per p JOIN tot t USING (agency_id))
SELECT agency_id, CAST(count(*) AS BIGINT) AS suppliers, sum(share * share) AS hhi, max(share) AS top_share
FROM sh GROUP BY agency_id
