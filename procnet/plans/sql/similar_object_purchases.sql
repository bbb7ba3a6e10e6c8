-- Small contracts of one agency within 30 days whose descriptions share 3/5 of their words.
WITH worded AS (
    SELECT contract_id, agency_id, supplier_id, total_value, signed_on,
           list_distinct(regexp_extract_all(lower(strip_accents(description)), '[\p{L}\p{Nd}]+')) AS words
    FROM graph_contracts
    WHERE total_value < 10000 AND signed_on IS NOT NULL AND description IS NOT NULL
), paired AS (
    SELECT a.agency_id, a.contract_id AS contract_id_1, b.contract_id AS contract_id_2,
           a.supplier_id AS supplier_1, b.supplier_id AS supplier_2,
           CAST(abs(date_diff('day', a.signed_on, b.signed_on)) AS BIGINT) AS days_apart,
           CAST(a.total_value + b.total_value AS DECIMAL(28, 2)) AS combined_value,
           len(list_intersect(a.words, b.words)) AS common_words, len(a.words) + len(b.words) AS both_words
    FROM worded a JOIN worded b ON a.agency_id = b.agency_id AND a.contract_id < b.contract_id
     AND abs(date_diff('day', a.signed_on, b.signed_on)) <= 30
)
SELECT agency_id, contract_id_1, contract_id_2, supplier_1, supplier_2, days_apart, combined_value,
       common_words, both_words - common_words AS all_words
FROM paired
WHERE common_words > 0 AND 5 * common_words >= 3 * (both_words - common_words)
