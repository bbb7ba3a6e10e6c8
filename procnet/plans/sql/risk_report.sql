WITH base AS (SELECT supplier_id, count(DISTINCT agency_id) AS agency_count, sum(total_value) AS total_value
              FROM graph_contracts GROUP BY 1),
shared AS (SELECT supplier_id, count(*) AS n FROM (
             SELECT src AS supplier_id, dst AS other, agency_id FROM link_agency_triples
             UNION SELECT dst, src, agency_id FROM link_agency_triples) GROUP BY 1),
rp AS (SELECT supplier_id, count(*) AS n FROM repeat_pairs GROUP BY 1),
sp AS (SELECT supplier_id, count(*) AS n FROM split_pairs GROUP BY 1)
SELECT s.supplier_id, s.supplier_name, CAST(coalesce(b.agency_count, 0) AS BIGINT) AS agency_count,
       CAST(coalesce(sh.n, 0) AS BIGINT) AS shared_agency_links, CAST(coalesce(rp.n, 0) AS BIGINT) AS repeat_pairs,
       CAST(coalesce(sp.n, 0) AS BIGINT) AS split_pairs, CAST(coalesce(b.total_value, 0) AS DECIMAL(28,2)) AS total_value
FROM graph_suppliers s LEFT JOIN base b USING (supplier_id) LEFT JOIN shared sh USING (supplier_id)
LEFT JOIN rp USING (supplier_id) LEFT JOIN sp USING (supplier_id)
