SELECT agency_id, CAST(count(*) AS BIGINT) AS contract_count, CAST(sum(total_value) AS DECIMAL(28,2)) AS total_value
FROM stream_contracts GROUP BY agency_id
