SELECT g.agency_id,
       CAST((SELECT count(*) FROM repeat_pairs r WHERE r.agency_id = g.agency_id) AS BIGINT) AS repeat_pairs,
       CAST((SELECT count(*) FROM split_pairs s WHERE s.agency_id = g.agency_id) AS BIGINT) AS split_pairs,
       CAST(coalesce((SELECT sum(combined_value) FROM split_pairs s WHERE s.agency_id = g.agency_id), 0) AS DECIMAL(28,2)) AS split_value,
       CAST((SELECT count(DISTINCT supplier_id) FROM split_pairs s WHERE s.agency_id = g.agency_id) AS BIGINT) AS split_suppliers
FROM graph_agencies g
