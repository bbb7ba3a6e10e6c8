SELECT c.contract_id, c.agency_id, ag.agency_name, c.supplier_id, s.supplier_name, s.party_type, s.address,
       c.modality_id, c.total_value, c.signed_on
FROM graph_contracts c JOIN graph_agencies ag USING (agency_id) JOIN graph_suppliers s USING (supplier_id)
