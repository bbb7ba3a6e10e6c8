SELECT ag.agency_name, c.contract_number, c.description, c.total_value, c.signed_on, c.contract_id,
       CAST(row_number() OVER (ORDER BY c.total_value DESC, c.contract_id) AS INTEGER) AS rank
FROM graph_contracts c JOIN graph_agencies ag USING (agency_id)
WHERE c.agency_id = (SELECT agency_id FROM busiest_agency)
