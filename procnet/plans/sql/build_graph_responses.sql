WITH names AS (
  SELECT supplier_id, coalesce(legal_name, supplier_name) AS supplier_name
  FROM (SELECT supplier_id, supplier_name, legal_name,
               row_number() OVER (PARTITION BY supplier_id ORDER BY raw_total DESC NULLS FIRST, arrived_at, contract_id) AS rn
        FROM records) WHERE rn = 1)
SELECT c.contract_id, c.agency_id, ag.agency_name, c.supplier_id, n.supplier_name, t.party_type, r.address,
       c.modality_id, c.total_value, c.signed_on
FROM graph_contracts c JOIN graph_agencies ag USING (agency_id) JOIN names n USING (supplier_id)
LEFT JOIN supplier_tax_ids t USING (supplier_id) LEFT JOIN response_addresses r USING (supplier_id)
