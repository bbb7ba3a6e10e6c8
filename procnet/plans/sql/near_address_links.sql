WITH located AS (
  SELECT g.supplier_id, r.street, r.municipio, r.uf, CAST(trim(r.numero) AS DECIMAL(38,0)) AS door
  FROM graph_suppliers g JOIN supplier_tax_ids t USING (supplier_id)
  JOIN registry_rows r ON length(t.tax_id) = 14 AND t.tax_id = r.rid
  WHERE r.street <> '' AND r.municipio <> '' AND r.uf <> '' AND regexp_full_match(trim(r.numero), '[0-9]+'))
SELECT a.supplier_id AS src, b.supplier_id AS dst, 'NEAR_ADDRESS' AS link_type,
       CAST(abs(a.door - b.door) AS BIGINT) AS gap
FROM located a JOIN located b
  ON a.street = b.street AND a.municipio = b.municipio AND a.uf = b.uf
 AND a.supplier_id < b.supplier_id AND abs(a.door - b.door) <= 2
