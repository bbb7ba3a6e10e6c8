-- (src, dst, agency) for same-address links whose two ends both contract with the agency.
SELECT DISTINCT l.src, l.dst, a.agency_id
FROM same_address_links l
JOIN (SELECT DISTINCT supplier_id, agency_id FROM graph_contracts) a ON a.supplier_id = l.src
JOIN (SELECT DISTINCT supplier_id, agency_id FROM graph_contracts) b ON b.supplier_id = l.dst AND b.agency_id = a.agency_id
