SELECT f.id_contrato_pncp AS contract_id, f.atualizado_em AS arrived_at,
       f.orgao_entidade_id NOT IN (SELECT orgao_entidade_id FROM dim_orgaos) AS missing_agency,
       (f.cnpj_contratada IS NULL OR f.cnpj_contratada NOT IN (SELECT cnpj_contratada FROM dim_fornecedores)) AS missing_supplier,
       (f.id_modalidade IS NULL OR f.id_modalidade NOT IN (SELECT id_modalidade FROM dim_modalidades)) AS missing_modality
FROM fato_contratos f
WHERE f.orgao_entidade_id NOT IN (SELECT orgao_entidade_id FROM dim_orgaos)
   OR f.cnpj_contratada IS NULL OR f.cnpj_contratada NOT IN (SELECT cnpj_contratada FROM dim_fornecedores)
   OR f.id_modalidade IS NULL OR f.id_modalidade NOT IN (SELECT id_modalidade FROM dim_modalidades)
