WITH s AS (SELECT agency_id, supplier_id, signed_on, total_value FROM graph_contracts
           WHERE total_value < 10000 AND signed_on IS NOT NULL),
g AS (SELECT *, CASE WHEN signed_on - lag(signed_on) OVER w <= 30 THEN 0 ELSE 1 END AS start
      FROM s WINDOW w AS (PARTITION BY agency_id, supplier_id ORDER BY signed_on)),
r AS (SELECT *, sum(start) OVER (PARTITION BY agency_id, supplier_id ORDER BY signed_on, start DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM g)
SELECT agency_id, supplier_id, min(signed_on) AS series_start, max(signed_on) AS series_end,
       CAST(count(*) AS BIGINT) AS contracts, CAST(sum(total_value) AS DECIMAL(28,2)) AS total_value
FROM r GROUP BY agency_id, supplier_id, run HAVING count(*) >= 2
