SELECT a.n AS agencies, s.n AS suppliers, c.n AS contracts, a.n + s.n + c.n AS total
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM graph_agencies) a,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM graph_suppliers) s,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM graph_contracts) c
