SELECT contract_id, contract_number, process_number, description, category, agency_id, agency_name,
       unit_code, unit_name, supplier_id, supplier_name, legal_name, modality_id, modality_name,
       initial_value, total_value, installment_value, signed_on, valid_from, valid_to, published_on,
       arrived_at
FROM records
