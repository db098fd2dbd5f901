-- The stored article, if any, of each tenant and id in the source.
SELECT l.tenant_name, id_col AS object_id, s.object_id IS NOT NULL AS is_found, properties_json, stored_at,
       stored_vector AS vector_values
FROM (SELECT DISTINCT tenant_name, id_col FROM articles WHERE id_col IS NOT NULL) l
LEFT JOIN stored_objects s
  ON s.class_name = 'Article' AND s.tenant_name IS NOT DISTINCT FROM l.tenant_name AND s.object_id = l.id_col
