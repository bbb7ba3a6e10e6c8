SELECT cnpj_contratada, agency_count, total_value, CAST(rank AS INTEGER) AS rank FROM (
  SELECT cnpj_contratada, CAST(count(DISTINCT orgao_entidade_id) AS BIGINT) AS agency_count,
         CAST(sum(valor_global) AS DECIMAL(28,2)) AS total_value,
         row_number() OVER (ORDER BY count(DISTINCT orgao_entidade_id) DESC, sum(valor_global) DESC NULLS FIRST,
                                     cnpj_contratada ASC NULLS FIRST) AS rank
  FROM fato_contratos GROUP BY cnpj_contratada HAVING count(DISTINCT orgao_entidade_id) > 1)
WHERE rank <= 80
