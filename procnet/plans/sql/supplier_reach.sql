-- Every (supplier, reachable supplier) pair over undirected links, itself included.
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM all_supplier_links WHERE src <> dst
                     UNION SELECT dst, src FROM all_supplier_links WHERE src <> dst),
r(s, n) AS (SELECT DISTINCT a, a FROM e UNION SELECT r.s, e.b FROM r JOIN e ON r.n = e.a)
SELECT s, n FROM r
