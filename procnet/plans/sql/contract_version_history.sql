-- Every version of each contract with its validity and its changes.
WITH versions AS (
    SELECT DISTINCT id_contrato_pncp, atualizado_em, valor_global, data_vigencia_fim,
           regexp_replace(coalesce(cnpj_contratada, ''), '[^0-9]', '', 'g') AS tax_id
    FROM fato_contratos
), ordered AS (
    SELECT *, row_number() OVER w AS version, lead(atualizado_em) OVER w AS next_arrival,
           lag(valor_global) OVER w AS last_value, lag(data_vigencia_fim) OVER w AS last_end, lag(tax_id) OVER w AS last_tax_id
    FROM versions WINDOW w AS (PARTITION BY id_contrato_pncp ORDER BY atualizado_em)
)
SELECT id_contrato_pncp AS contract_id, CAST(version AS INTEGER) AS version, atualizado_em AS arrived_at,
       next_arrival AS replaced_at, valor_global AS total_value,
       CASE WHEN version > 1 THEN CAST(coalesce(valor_global, 0) - coalesce(last_value, 0) AS DECIMAL(28, 2)) END AS value_change,
       CAST(date_diff('day', last_end, data_vigencia_fim) AS BIGINT) AS days_extended,
       version > 1 AND tax_id <> last_tax_id AS supplier_changed
FROM ordered
