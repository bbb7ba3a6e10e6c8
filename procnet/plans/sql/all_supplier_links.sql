SELECT src, dst, link_type FROM same_address_links
UNION SELECT src, dst, link_type FROM near_address_links
UNION SELECT src, dst, link_type FROM corporate_group_links
UNION SELECT src, dst, link_type FROM shared_partner_links
