SELECT 'contract' AS entity, contract_id AS key, CAST(count(*) AS BIGINT) AS copies FROM records GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'supplier', regexp_replace(cnpj_contratada, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'), CAST(count(*) AS BIGINT)
  FROM dim_fornecedores GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'agency', orgao_entidade_id, CAST(count(*) AS BIGINT) FROM dim_orgaos GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'modality', CAST(id_modalidade AS VARCHAR), CAST(count(*) AS BIGINT) FROM dim_modalidades GROUP BY 2 HAVING count(*) > 1
