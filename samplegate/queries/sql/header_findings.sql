WITH template AS (
    SELECT column_name FROM (DESCRIBE submitted_samples)
    WHERE column_name NOT IN ('submission_id', 'row_no', 'modality')
),
named AS (SELECT DISTINCT submission_id, unnest(header_names) AS column_name FROM submissions)
SELECT submission_id, column_name, 'missing' AS finding
FROM (SELECT submission_id, unnest((SELECT list(column_name) FROM template)) AS column_name FROM submissions)
ANTI JOIN named USING (submission_id, column_name)
UNION ALL
SELECT submission_id, column_name, 'unexpected'
FROM named ANTI JOIN template USING (column_name)
WHERE column_name != 'modality'
