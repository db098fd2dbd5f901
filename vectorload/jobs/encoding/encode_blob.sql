-- Each place's photo as base64 text.
SELECT row_id,
       CASE WHEN photo IS NOT NULL THEN 'binary' WHEN photo_base64 IS NOT NULL THEN 'text' ELSE 'none' END AS blob_source,
       coalesce(to_base64(photo), photo_base64, '') AS blob_text
FROM places
