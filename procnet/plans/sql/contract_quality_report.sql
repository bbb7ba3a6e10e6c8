WITH f AS (SELECT *, orgao_entidade_id IN (SELECT orgao_entidade_id FROM dim_orgaos) AS a_ok,
                  cnpj_contratada IN (SELECT cnpj_contratada FROM dim_fornecedores) AS s_ok,
                  id_modalidade IN (SELECT id_modalidade FROM dim_modalidades) AS m_ok
           FROM fato_contratos),
d AS (SELECT DISTINCT * FROM fato_contratos)
SELECT 'repeated_row' AS "check", CAST((SELECT count(*) FROM fato_contratos) - (SELECT count(*) FROM d) AS BIGINT) AS rows
UNION ALL SELECT 'multi_version_key', CAST(count(*) AS BIGINT) FROM (SELECT id_contrato_pncp FROM d GROUP BY 1 HAVING count(*) >= 2)
UNION ALL SELECT 'unknown_agency', CAST(count(*) FILTER (WHERE NOT coalesce(a_ok, false)) AS BIGINT) FROM f
UNION ALL SELECT 'null_supplier', CAST(count(*) FILTER (WHERE cnpj_contratada IS NULL) AS BIGINT) FROM f
UNION ALL SELECT 'unknown_supplier', CAST(count(*) FILTER (WHERE cnpj_contratada IS NOT NULL AND NOT s_ok) AS BIGINT) FROM f
UNION ALL SELECT 'null_modality', CAST(count(*) FILTER (WHERE id_modalidade IS NULL) AS BIGINT) FROM f
UNION ALL SELECT 'unknown_modality', CAST(count(*) FILTER (WHERE id_modalidade IS NOT NULL AND NOT m_ok) AS BIGINT) FROM f
UNION ALL SELECT 'null_total', CAST(count(*) FILTER (WHERE valor_global IS NULL) AS BIGINT) FROM f
UNION ALL SELECT 'negative_total', CAST(count(*) FILTER (WHERE valor_global < 0) AS BIGINT) FROM f
UNION ALL SELECT 'null_signed', CAST(count(*) FILTER (WHERE data_assinatura IS NULL) AS BIGINT) FROM f
UNION ALL SELECT 'published_before_signed', CAST(count(*) FILTER (WHERE data_publicacao < data_assinatura) AS BIGINT) FROM f
UNION ALL SELECT 'ends_before_starts', CAST(count(*) FILTER (WHERE data_vigencia_fim < data_vigencia_inicio) AS BIGINT) FROM f
