SELECT agency_id FROM graph_contracts GROUP BY agency_id ORDER BY count(*) DESC, agency_id LIMIT 1
