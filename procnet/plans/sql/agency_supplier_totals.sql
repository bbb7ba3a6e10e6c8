SELECT s.supplier_name, CAST(count(*) AS BIGINT) AS contract_count,
       CAST(coalesce(sum(c.total_value), 0) AS DECIMAL(28,2)) AS total_value
FROM graph_contracts c JOIN graph_suppliers s USING (supplier_id)
WHERE c.agency_id = (SELECT agency_id FROM busiest_agency)
GROUP BY s.supplier_name
