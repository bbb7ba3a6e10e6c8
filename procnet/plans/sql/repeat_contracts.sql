SELECT ag.agency_name, s.supplier_name, p.contract_1, p.signed_1, p.contract_2, p.signed_2,
       p.days_apart, p.combined_value, p.contract_id_1, p.contract_id_2
FROM repeat_pairs p
LEFT JOIN graph_agencies ag USING (agency_id) LEFT JOIN graph_suppliers s USING (supplier_id)
