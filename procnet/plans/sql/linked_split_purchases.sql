WITH small AS (SELECT * FROM graph_contracts WHERE total_value < 10000 AND signed_on IS NOT NULL),
kinds AS (SELECT least(src, dst) AS lo, greatest(src, dst) AS hi, list_sort(list(DISTINCT link_type)) AS link_types
          FROM all_supplier_links WHERE src <> dst GROUP BY 1, 2)
SELECT a.agency_id, a.contract_id AS contract_id_1, b.contract_id AS contract_id_2,
       a.supplier_id AS supplier_1, b.supplier_id AS supplier_2,
       CAST(abs(b.signed_on - a.signed_on) AS BIGINT) AS days_apart,
       CAST(a.total_value + b.total_value AS DECIMAL(28,2)) AS combined_value, k.link_types
FROM small a JOIN small b ON a.agency_id = b.agency_id AND a.contract_id < b.contract_id
 AND a.supplier_id <> b.supplier_id AND abs(b.signed_on - a.signed_on) <= 30
JOIN kinds k ON k.lo = least(a.supplier_id, b.supplier_id) AND k.hi = greatest(a.supplier_id, b.supplier_id)
