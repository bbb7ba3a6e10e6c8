WITH top AS (SELECT cnpj_contratada FROM top_multi_agency_suppliers WHERE cnpj_contratada IS NOT NULL),
kept AS (SELECT r.*, row_number() OVER (ORDER BY raw_total DESC NULLS FIRST, contract_id, arrived_at) AS position
         FROM records r WHERE raw_supplier IN (SELECT cnpj_contratada FROM top))
SELECT CAST(k.position AS INTEGER) AS position, k.contract_id, k.agency_id, k.supplier_id, k.supplier_name,
       t.party_type, a.address, k.total_value, k.signed_on
FROM kept k LEFT JOIN supplier_tax_ids t USING (supplier_id) LEFT JOIN registry_addresses a USING (supplier_id)
WHERE k.position <= 200
