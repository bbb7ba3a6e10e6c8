SELECT orgao_entidade_id AS agency_id, nome_orgao AS agency_name, codigo_unidade AS unit_code,
       nome_unidade AS unit_name
FROM dim_orgaos WHERE orgao_entidade_id IN (SELECT agency_id FROM records)
