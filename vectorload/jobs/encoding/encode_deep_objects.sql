-- Every non-null value in a place's details.
WITH kept AS (
    SELECT row_id, [i FOR i IN details.inspections IF i IS NOT NULL] AS listed FROM places
), inspections AS (
    SELECT row_id, 'details.inspections[' || unnest(range(len(listed))) || ']' AS path, unnest(listed) AS i
    FROM kept
), containers(row_id, value_path, value_kind) AS (
    SELECT row_id, 'details', 'object' FROM places WHERE details IS NOT NULL
    UNION ALL SELECT row_id, 'details.inspections', 'list' FROM kept WHERE listed IS NOT NULL
    UNION ALL SELECT row_id, path, 'object' FROM inspections
    UNION ALL SELECT row_id, path || '.readings', 'list' FROM inspections WHERE i.readings IS NOT NULL
    UNION ALL SELECT row_id, path || '.remark', 'object' FROM inspections WHERE i.remark IS NOT NULL
), texts(row_id, value_path, text_value) AS (
    SELECT row_id, 'details.note', details.note FROM places
    UNION ALL SELECT row_id, path || '.held_on', strftime(i.held_on, '%Y-%m-%d') || 'T00:00:00Z' FROM inspections
    UNION ALL SELECT row_id, path || '.remark.tag', i.remark.tag FROM inspections
), numbers(row_id, value_path, number_value) AS (
    SELECT row_id, 'details.seats', details.seats::DOUBLE FROM places
    UNION ALL SELECT row_id, 'details.floor_area', details.floor_area FROM places
    UNION ALL SELECT row_id, path || '.remark.weight', i.remark.weight FROM inspections
    UNION ALL SELECT row_id, path || '.readings[' || unnest(range(len(i.readings))) || ']',
                     unnest([coalesce(x, 0) FOR x IN i.readings]) FROM inspections
)
SELECT *, NULL::VARCHAR AS text_value, NULL::DOUBLE AS number_value, NULL::BOOLEAN AS bool_value FROM containers
UNION ALL SELECT row_id, value_path, 'text', text_value, NULL, NULL FROM texts WHERE text_value IS NOT NULL
UNION ALL SELECT row_id, value_path, 'number', NULL, number_value, NULL FROM numbers WHERE number_value IS NOT NULL
UNION ALL SELECT row_id, path || '.passed', 'boolean', NULL, NULL, i.passed FROM inspections WHERE i.passed IS NOT NULL
