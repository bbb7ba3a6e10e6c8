SELECT c.supplier_id, s.supplier_name, CAST(count(DISTINCT c.agency_id) AS BIGINT) AS agency_count
FROM graph_contracts c LEFT JOIN graph_suppliers s USING (supplier_id)
GROUP BY c.supplier_id, s.supplier_name HAVING count(DISTINCT c.agency_id) > 1
