SELECT t.supplier_id, t.tax_id, r.address
FROM supplier_tax_ids t LEFT JOIN registry_rows r ON length(t.tax_id) = 14 AND t.tax_id = r.rid
