SELECT id_contrato_pncp AS contract_id, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(DISTINCT orgao_entidade_id) AS BIGINT) AS agencies,
       CAST(count(DISTINCT CASE WHEN cnpj_contratada IS NOT NULL THEN regexp_replace(cnpj_contratada, '[^0-9]', '', 'g') END) AS BIGINT) AS suppliers,
       min(atualizado_em) AS first_arrival, max(atualizado_em) AS last_arrival
FROM (SELECT DISTINCT * FROM fato_contratos)
GROUP BY id_contrato_pncp
HAVING count(DISTINCT orgao_entidade_id) > 1
    OR count(DISTINCT CASE WHEN cnpj_contratada IS NOT NULL THEN regexp_replace(cnpj_contratada, '[^0-9]', '', 'g') END) > 1
