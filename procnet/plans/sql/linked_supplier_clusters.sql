SELECT s AS supplier_id, min(n) AS cluster_id, CAST(count(*) AS BIGINT) AS cluster_size
FROM supplier_reach GROUP BY s
