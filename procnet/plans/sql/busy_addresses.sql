SELECT address, CAST(count(*) AS BIGINT) AS supplier_count,
       CAST(count(*) * (count(*) - 1) / 2 AS BIGINT) AS link_count
FROM graph_suppliers WHERE address IS NOT NULL GROUP BY address HAVING count(*) >= 2
