WITH sp AS (
  SELECT regexp_replace(cnpj_contratada, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS spelling FROM fato_contratos WHERE cnpj_contratada IS NOT NULL
  UNION
  SELECT regexp_replace(cnpj_contratada, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') FROM dim_fornecedores WHERE cnpj_contratada IS NOT NULL),
dims AS (SELECT DISTINCT regexp_replace(cnpj_contratada, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS spelling FROM dim_fornecedores),
fr AS (SELECT regexp_replace(cnpj_contratada, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS spelling, count(*) AS n
       FROM fato_contratos WHERE cnpj_contratada IS NOT NULL GROUP BY 1)
SELECT regexp_replace(sp.spelling, '[^0-9]', '', 'g') AS tax_id, list_sort(list(sp.spelling)) AS spellings,
       CAST(count(dims.spelling) AS BIGINT) AS dimension_spellings, CAST(coalesce(sum(fr.n), 0) AS BIGINT) AS fact_rows
FROM sp LEFT JOIN dims USING (spelling) LEFT JOIN fr USING (spelling)
WHERE regexp_replace(sp.spelling, '[^0-9]', '', 'g') <> ''
GROUP BY 1 HAVING count(*) >= 2
