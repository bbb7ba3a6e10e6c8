-- One row per contract key: its first record in load order.
SELECT contract_id, agency_id, supplier_id, modality_id, contract_number, process_number,
       description, category, initial_value, total_value, installment_value, signed_on,
       valid_from, valid_to, published_on
FROM (SELECT *, row_number() OVER (PARTITION BY contract_id
                                   ORDER BY raw_total DESC NULLS FIRST, arrived_at, contract_id) AS rn
      FROM records)
WHERE rn = 1
