SELECT s.supplier_name, ag.agency_name, p.contract_1, p.value_1, p.contract_2, p.value_2,
       p.days_apart, p.combined_value, p.contract_id_1, p.contract_id_2
FROM stream_pairs p LEFT JOIN graph_agencies ag USING (agency_id) LEFT JOIN graph_suppliers s USING (supplier_id)
WHERE p.value_1 < 10000 AND p.value_2 < 10000
  AND (p.arrived_1 >= TIMESTAMPTZ '2026-01-01 00:00:00+00' OR p.arrived_2 >= TIMESTAMPTZ '2026-01-01 00:00:00+00')
