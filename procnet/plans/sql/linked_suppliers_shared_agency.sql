SELECT DISTINCT sa.supplier_name AS supplier_a, sb.supplier_name AS supplier_b, sa.address, ag.agency_name
FROM link_agency_triples t
JOIN graph_suppliers sa ON sa.supplier_id = t.src
JOIN graph_suppliers sb ON sb.supplier_id = t.dst
JOIN graph_agencies ag ON ag.agency_id = t.agency_id
