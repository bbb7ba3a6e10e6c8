WITH pairs AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM all_supplier_links WHERE src <> dst),
el AS (SELECT p.src, p.dst, a.tender_id, a.tender_date, a.won AS won_src,
              CASE WHEN a.won THEN p.src ELSE p.dst END AS winner
       FROM pairs p JOIN tender_entries a ON a.supplier_id = p.src
       JOIN tender_entries b ON b.supplier_id = p.dst AND b.tender_id = a.tender_id
       WHERE a.tender_date IS NOT NULL AND a.won <> b.won),
seq AS (SELECT *, lag(winner) OVER (PARTITION BY src, dst ORDER BY tender_date, tender_id) AS prev FROM el)
SELECT src, dst, CAST(count(*) AS BIGINT) AS tenders,
       CAST(count(*) FILTER (WHERE won_src) AS BIGINT) AS wins_src,
       CAST(count(*) FILTER (WHERE NOT won_src) AS BIGINT) AS wins_dst,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> winner) AS BIGINT) AS winner_changes,
       min(tender_date) AS first_date, max(tender_date) AS last_date
FROM seq GROUP BY src, dst
HAVING count(*) >= 3 AND count(*) FILTER (WHERE won_src) >= 1 AND count(*) FILTER (WHERE NOT won_src) >= 1
