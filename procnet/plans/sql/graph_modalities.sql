SELECT id_modalidade AS modality_id, nome_modalidade AS modality_name
FROM dim_modalidades WHERE id_modalidade IN (SELECT modality_id FROM records)
