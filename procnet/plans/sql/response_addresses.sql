-- Addresses from stored lookups: status 200 bodies that are JSON objects.
WITH parsed AS (
  SELECT tax_id AS rid,
         trim(concat_ws(' ', nullif(coalesce(json_extract_string(body, '$.descricao_tipo_de_logradouro'), ''), ''),
                              nullif(coalesce(json_extract_string(body, '$.logradouro'), ''), ''))) || ', '
         || coalesce(json_extract_string(body, '$.numero'), '') || ' - '
         || coalesce(json_extract_string(body, '$.bairro'), '') || ', '
         || coalesce(json_extract_string(body, '$.municipio'), '') || '/'
         || coalesce(json_extract_string(body, '$.uf'), '') AS txt
  FROM lookup_responses
  WHERE status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT')
SELECT t.supplier_id, t.tax_id, CASE WHEN length(p.txt) >= 10 THEN p.txt END AS address
FROM supplier_tax_ids t LEFT JOIN parsed p ON length(t.tax_id) = 14 AND t.tax_id = p.rid
