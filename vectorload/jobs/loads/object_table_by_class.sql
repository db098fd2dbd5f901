-- The stored articles without their vectors.
SELECT tenant_name, object_id, properties_json, stored_at
FROM stored_objects
WHERE class_name = 'Article'
