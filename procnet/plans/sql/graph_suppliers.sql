-- One row per supplier key among all records; name of its first record in load order.
SELECT g.supplier_id, g.supplier_name, t.party_type, a.address
FROM (SELECT supplier_id, supplier_name
      FROM (SELECT supplier_id, supplier_name,
                   row_number() OVER (PARTITION BY supplier_id
                                      ORDER BY raw_total DESC NULLS FIRST, arrived_at, contract_id) AS rn
            FROM records)
      WHERE rn = 1) g
LEFT JOIN supplier_tax_ids t USING (supplier_id)
LEFT JOIN registry_addresses a USING (supplier_id)
