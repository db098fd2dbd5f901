-- Two fields of each non-null inspection.
SELECT row_id,
       [i.passed FOR i IN listed] AS passed,
       [strftime(i.held_on, '%Y-%m-%d') || 'T00:00:00Z' FOR i IN listed] AS held_on
FROM (SELECT row_id, coalesce([i FOR i IN details.inspections IF i IS NOT NULL], []) AS listed FROM places)
