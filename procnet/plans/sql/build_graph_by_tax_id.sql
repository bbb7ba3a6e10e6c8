-- One row per contract, with suppliers matched by the digits of their ids.
WITH identities AS (
    SELECT CASE WHEN regexp_replace(cnpj_contratada, '[^0-9]', '', 'g') <> '' THEN regexp_replace(cnpj_contratada, '[^0-9]', '', 'g')
                ELSE cnpj_contratada END AS identity,
           arg_min(nome_contratada, cnpj_contratada) AS supplier_name
    FROM dim_fornecedores GROUP BY 1
), matched AS (
    SELECT f.id_contrato_pncp AS contract_id, f.orgao_entidade_id AS agency_id,
           regexp_replace(i.identity, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS supplier_id, i.supplier_name,
           f.id_modalidade AS modality_id, CAST(coalesce(f.valor_global, 0) AS DECIMAL(18, 2)) AS total_value,
           f.data_assinatura AS signed_on,
           row_number() OVER (PARTITION BY f.id_contrato_pncp
                              ORDER BY f.valor_global DESC NULLS FIRST, f.atualizado_em) AS rn
    FROM fato_contratos f
    JOIN dim_orgaos o ON f.orgao_entidade_id = o.orgao_entidade_id
    JOIN dim_modalidades m ON f.id_modalidade = m.id_modalidade
    JOIN identities i ON i.identity = CASE WHEN regexp_replace(f.cnpj_contratada, '[^0-9]', '', 'g') <> ''
                                           THEN regexp_replace(f.cnpj_contratada, '[^0-9]', '', 'g') ELSE f.cnpj_contratada END
)
SELECT c.contract_id, c.agency_id, c.supplier_id, c.supplier_name,
       CASE WHEN length(c.supplier_id) = 14 AND regexp_matches(c.supplier_id, '^[0-9]+$') THEN 'PJ' ELSE 'PF' END AS party_type,
       r.address, c.modality_id, c.total_value, c.signed_on,
       c.contract_id NOT IN (SELECT contract_id FROM graph_contracts) AS recovered
FROM matched c LEFT JOIN registry_rows r ON r.rid = c.supplier_id
WHERE c.rn = 1
