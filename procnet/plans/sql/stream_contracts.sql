-- Accepted fact rows (references resolve), the earliest arrival per contract key.
SELECT contract_id, agency_id, supplier_id, modality_id, contract_number, total_value, signed_on, arrived_at FROM (
  SELECT f.id_contrato_pncp AS contract_id, f.orgao_entidade_id AS agency_id,
         regexp_replace(f.cnpj_contratada, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS supplier_id,
         f.id_modalidade AS modality_id, f.numero_contrato AS contract_number,
         CAST(coalesce(f.valor_global, 0) AS DECIMAL(18,2)) AS total_value, f.data_assinatura AS signed_on,
         f.atualizado_em AS arrived_at,
         row_number() OVER (PARTITION BY f.id_contrato_pncp ORDER BY f.atualizado_em) AS rn
  FROM fato_contratos f
  JOIN dim_orgaos o ON f.orgao_entidade_id = o.orgao_entidade_id
  JOIN dim_fornecedores s ON f.cnpj_contratada = s.cnpj_contratada
  JOIN dim_modalidades m ON f.id_modalidade = m.id_modalidade)
WHERE rn = 1
