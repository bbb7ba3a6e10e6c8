WITH early AS (SELECT * FROM records WHERE arrived_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
ex_c AS (SELECT DISTINCT contract_id FROM early),
ex_a AS (SELECT DISTINCT agency_id FROM early),
ex_s AS (SELECT DISTINCT supplier_id FROM early),
ex_m AS (SELECT DISTINCT modality_id FROM early),
b AS (SELECT id_contrato_pncp AS contract_id, atualizado_em AS arrived_at,
             orgao_entidade_id IN (SELECT agency_id FROM ex_a) AS a_ok,
             coalesce(regexp_replace(cnpj_contratada, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') IN (SELECT supplier_id FROM ex_s), false) AS s_ok,
             coalesce(id_modalidade IN (SELECT modality_id FROM ex_m), false) AS m_ok,
             id_contrato_pncp IN (SELECT contract_id FROM ex_c) AS known
      FROM fato_contratos WHERE atualizado_em >= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY arrived_at) AS rn FROM b)
SELECT contract_id, arrived_at,
       CASE WHEN NOT a_ok THEN 'agency' WHEN NOT s_ok THEN 'supplier' WHEN NOT m_ok THEN 'modality' ELSE 'duplicate' END AS reason
FROM ranked
WHERE NOT (a_ok AND s_ok AND m_ok AND NOT known AND rn = 1)
