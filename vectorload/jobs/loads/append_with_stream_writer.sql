-- Each place's seats and inspection dates under the version 5 UUID of its row_id.
WITH hashed AS (
    SELECT *, sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(row_id::VARCHAR)) AS h FROM places
)
SELECT concat_ws('-', h[1:8], h[9:12], '5' || h[14:16],
                 '89ab'[(strpos('0123456789abcdef', h[17]) - 1) % 4 + 1] || h[18:20], h[21:32]) AS object_id,
       details.seats,
       [strftime(i.held_on, '%Y-%m-%d') || 'T00:00:00Z' FOR i IN details.inspections IF i IS NOT NULL] AS inspection_dates
FROM hashed
