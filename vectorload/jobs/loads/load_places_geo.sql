-- Each place with its coordinates.
SELECT row_id, coalesce(title, '') AS title, geo IS NOT NULL AS has_geo, geo.latitude, geo.longitude
FROM places
