SELECT agency_id AS src, 'AWARDED' AS rel, contract_id AS dst FROM graph_contracts
UNION SELECT supplier_id, 'SUPPLIED', contract_id FROM graph_contracts
UNION SELECT contract_id, 'HAS_MODALITY', CAST(modality_id AS VARCHAR) FROM graph_contracts
