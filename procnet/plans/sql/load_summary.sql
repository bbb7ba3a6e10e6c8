SELECT CAST(count(*) AS BIGINT) AS contracts, CAST(count(DISTINCT r.supplier_id) AS BIGINT) AS suppliers,
       CAST(count(*) FILTER (WHERE a.address IS NOT NULL) AS BIGINT) AS contracts_with_address,
       (SELECT CAST(count(*) AS BIGINT) FROM same_address_links) AS address_links
FROM records r LEFT JOIN registry_addresses a USING (supplier_id)
