SELECT contract_id, agency_id, supplier_id, modality_id, total_value, signed_on, loaded_month FROM (
  SELECT *, strftime(timezone('UTC', arrived_at), '%Y-%m') AS loaded_month,
         row_number() OVER (PARTITION BY contract_id ORDER BY strftime(timezone('UTC', arrived_at), '%Y-%m'),
                            raw_total DESC NULLS FIRST, arrived_at, contract_id) AS rn
  FROM records)
WHERE rn = 1
