-- The names of the non-null fields of a place's details.
SELECT row_id,
       CASE WHEN details IS NOT NULL THEN [name FOR name IN [
           CASE WHEN details.seats IS NOT NULL THEN 'seats' END,
           CASE WHEN details.floor_area IS NOT NULL THEN 'floor_area' END,
           CASE WHEN details.note IS NOT NULL THEN 'note' END,
           CASE WHEN details.inspections IS NOT NULL THEN 'inspections' END
       ] IF name IS NOT NULL] END AS sent_fields
FROM places
