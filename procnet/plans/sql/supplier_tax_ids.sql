-- Trimmed supplier keys with their digits-only tax id and party type.
SELECT supplier_id, regexp_replace(supplier_id, '[^0-9]', '', 'g') AS tax_id,
       CASE WHEN length(regexp_replace(supplier_id, '[^0-9]', '', 'g')) = 14 THEN 'PJ' ELSE 'PF' END AS party_type
FROM (SELECT DISTINCT regexp_replace(cnpj_contratada, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS supplier_id
      FROM dim_fornecedores)
