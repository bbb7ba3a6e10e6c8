SELECT a.supplier_id AS src, b.supplier_id AS dst, 'SAME_ADDRESS' AS link_type
FROM graph_suppliers a JOIN graph_suppliers b ON a.address = b.address AND a.supplier_id < b.supplier_id
