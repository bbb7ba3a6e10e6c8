WITH c AS (SELECT g.supplier_id, substr(t.tax_id, 1, 8) AS root
           FROM graph_suppliers g JOIN supplier_tax_ids t USING (supplier_id) WHERE g.party_type = 'PJ'),
p AS (SELECT DISTINCT company_root, partner_id, upper(trim(partner_name)) AS pname
      FROM partners WHERE partner_id IS NOT NULL)
SELECT a.supplier_id AS src, b.supplier_id AS dst, 'SHARED_PARTNER' AS link_type,
       CAST(count(*) AS BIGINT) AS shared
FROM c a JOIN c b ON a.supplier_id < b.supplier_id
JOIN p pa ON pa.company_root = a.root
JOIN p pb ON pb.company_root = b.root AND pa.partner_id = pb.partner_id AND pa.pname = pb.pname
GROUP BY 1, 2
