SELECT r.supplier_id, r.tax_id, r.address AS registry_address, s.address AS response_address
FROM registry_addresses r JOIN response_addresses s USING (supplier_id)
WHERE r.address IS NOT NULL AND s.address IS NOT NULL AND r.address <> s.address
