-- Pairs of graph contracts of one agency and supplier signed at most 30 days apart.
SELECT a.agency_id, a.supplier_id, a.contract_id AS contract_id_1, b.contract_id AS contract_id_2,
       a.contract_number AS contract_1, b.contract_number AS contract_2,
       a.signed_on AS signed_1, b.signed_on AS signed_2, a.total_value AS value_1, b.total_value AS value_2,
       CAST(abs(b.signed_on - a.signed_on) AS BIGINT) AS days_apart,
       CAST(a.total_value + b.total_value AS DECIMAL(28,2)) AS combined_value
FROM graph_contracts a JOIN graph_contracts b
  ON a.agency_id = b.agency_id AND a.supplier_id = b.supplier_id AND a.contract_id < b.contract_id
 AND abs(b.signed_on - a.signed_on) <= 30
