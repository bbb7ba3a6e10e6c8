SELECT a.supplier_id AS src, b.supplier_id AS dst, CAST(count(*) AS BIGINT) AS shared_tenders,
       CAST(count(*) FILTER (WHERE a.won AND b.won) AS BIGINT) AS both_won
FROM tender_entries a JOIN tender_entries b ON a.tender_id = b.tender_id AND a.supplier_id < b.supplier_id
GROUP BY 1, 2 HAVING count(*) >= 3
