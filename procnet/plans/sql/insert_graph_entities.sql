-- Outcome of inserting every dimension row into the graph of the records before the cutoff.
WITH early AS (
    SELECT * FROM records WHERE arrived_at < TIMESTAMPTZ '2023-02-01 00:00:00+00'
), known AS (
    SELECT DISTINCT 'agency' AS entity, agency_id AS key FROM early
    UNION SELECT 'supplier', supplier_id FROM early
    UNION SELECT 'modality', CAST(modality_id AS VARCHAR) FROM early
), delivered AS (
    SELECT 'agency' AS entity, orgao_entidade_id AS key FROM dim_orgaos
    UNION ALL SELECT 'supplier', regexp_replace(cnpj_contratada, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') FROM dim_fornecedores
    UNION ALL SELECT 'modality', CAST(id_modalidade AS VARCHAR) FROM dim_modalidades
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity, key) AS n FROM delivered
)
SELECT n.entity, n.key, CASE WHEN k.key IS NULL AND n.n = 1 THEN 'inserted' ELSE 'duplicate' END AS outcome
FROM numbered n LEFT JOIN known k ON n.entity = k.entity AND n.key = k.key
