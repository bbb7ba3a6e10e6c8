SELECT contract_id_1, contract_id_2, 1 AS step, agency_id AS src, 'AWARDED' AS rel, contract_id_1 AS dst FROM repeat_pairs
UNION ALL SELECT contract_id_1, contract_id_2, 2, supplier_id, 'SUPPLIED', contract_id_1 FROM repeat_pairs
UNION ALL SELECT contract_id_1, contract_id_2, 3, agency_id, 'AWARDED', contract_id_2 FROM repeat_pairs
UNION ALL SELECT contract_id_1, contract_id_2, 4, supplier_id, 'SUPPLIED', contract_id_2 FROM repeat_pairs
