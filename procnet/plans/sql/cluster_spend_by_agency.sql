WITH cl AS (SELECT s AS supplier_id, min(n) AS cluster_id FROM supplier_reach GROUP BY s),
tot AS (SELECT agency_id, sum(total_value) AS total FROM graph_contracts GROUP BY 1)
SELECT c.agency_id, cl.cluster_id, CAST(count(DISTINCT c.supplier_id) AS BIGINT) AS members_used,
       CAST(count(*) AS BIGINT) AS contracts, CAST(sum(c.total_value) AS DECIMAL(28,2)) AS spend,
       CASE WHEN max(t.total) <> 0 THEN CAST(sum(c.total_value) AS DOUBLE) / CAST(max(t.total) AS DOUBLE) END AS share
FROM graph_contracts c JOIN cl USING (supplier_id) JOIN tot t USING (agency_id)
GROUP BY c.agency_id, cl.cluster_id
