-- Fact rows whose agency, supplier (exact text) and method resolve, with amounts coerced.
SELECT f.id_contrato_pncp AS contract_id, f.numero_contrato AS contract_number,
       f.processo AS process_number, f.objeto_contrato AS description,
       f.categoria_processo AS category, f.orgao_entidade_id AS agency_id,
       o.nome_orgao AS agency_name, o.codigo_unidade AS unit_code, o.nome_unidade AS unit_name,
       regexp_replace(f.cnpj_contratada, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS supplier_id,
       s.nome_contratada AS supplier_name, s.nome_razao_social AS legal_name,
       f.id_modalidade AS modality_id, m.nome_modalidade AS modality_name,
       CAST(coalesce(f.valor_inicial, 0) AS DECIMAL(18,2)) AS initial_value,
       CAST(coalesce(f.valor_global, 0) AS DECIMAL(18,2)) AS total_value,
       CAST(coalesce(f.valor_parcelas, 0) AS DECIMAL(18,2)) AS installment_value,
       f.data_assinatura AS signed_on, f.data_vigencia_inicio AS valid_from,
       f.data_vigencia_fim AS valid_to, f.data_publicacao AS published_on,
       f.atualizado_em AS arrived_at, f.valor_global AS raw_total, f.cnpj_contratada AS raw_supplier
FROM fato_contratos f
JOIN dim_orgaos o ON f.orgao_entidade_id = o.orgao_entidade_id
JOIN dim_fornecedores s ON f.cnpj_contratada = s.cnpj_contratada
JOIN dim_modalidades m ON f.id_modalidade = m.id_modalidade
