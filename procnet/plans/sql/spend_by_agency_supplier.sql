SELECT agency_id, supplier_id, CAST(count(*) AS BIGINT) AS contracts,
       CAST(sum(total_value) AS DECIMAL(28,2)) AS total_value,
       min(signed_on) AS first_signed, max(signed_on) AS last_signed
FROM graph_contracts GROUP BY agency_id, supplier_id
