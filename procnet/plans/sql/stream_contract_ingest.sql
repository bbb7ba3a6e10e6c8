SELECT contract_id, agency_id, supplier_id, modality_id, total_value, signed_on, arrived_at FROM stream_contracts
