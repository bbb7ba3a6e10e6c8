SELECT 'month' AS level, agency_id, strftime(signed_on, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS contracts,
       CAST(sum(total_value) AS DECIMAL(28,2)) AS total_value
FROM graph_contracts WHERE signed_on IS NOT NULL GROUP BY agency_id, strftime(signed_on, '%Y-%m')
UNION ALL
SELECT 'agency', agency_id, NULL, CAST(count(*) AS BIGINT), CAST(sum(total_value) AS DECIMAL(28,2))
FROM graph_contracts GROUP BY agency_id
UNION ALL
SELECT 'all', NULL, NULL, CAST(count(*) AS BIGINT), CAST(sum(total_value) AS DECIMAL(28,2)) FROM graph_contracts
