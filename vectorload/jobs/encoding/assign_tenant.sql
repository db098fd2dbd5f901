-- Every article under one tenant.
SELECT row_id, 'Headline' AS class_name, 'tenant_a' AS tenant_name FROM articles
