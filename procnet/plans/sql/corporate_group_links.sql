WITH c AS (SELECT g.supplier_id, substr(t.tax_id, 1, 8) AS root
           FROM graph_suppliers g JOIN supplier_tax_ids t USING (supplier_id) WHERE g.party_type = 'PJ')
SELECT a.supplier_id AS src, b.supplier_id AS dst, 'CORPORATE_GROUP' AS link_type, a.root
FROM c a JOIN c b ON a.root = b.root AND a.supplier_id < b.supplier_id
