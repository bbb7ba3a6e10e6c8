SELECT agency_id, CAST(count(*) AS BIGINT) AS contracts, CAST(sum(total_value) AS DECIMAL(28,2)) AS total_value,
       CAST(count(*) FILTER (WHERE modality_id IN (30, 31)) AS BIGINT) AS no_bid_contracts,
       CAST(coalesce(sum(total_value) FILTER (WHERE modality_id IN (30, 31)), 0) AS DECIMAL(28,2)) AS no_bid_value,
       CASE WHEN sum(total_value) <> 0
            THEN CAST(coalesce(sum(total_value) FILTER (WHERE modality_id IN (30, 31)), 0) AS DOUBLE)
                 / CAST(sum(total_value) AS DOUBLE) END AS no_bid_share
FROM graph_contracts GROUP BY agency_id
