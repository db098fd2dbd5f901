-- The stored articles without a tenant.
SELECT tenant_name, object_id, properties_json, stored_vector AS vector_values
FROM stored_objects
WHERE class_name = 'Article' AND coalesce(tenant_name, '') = ''
