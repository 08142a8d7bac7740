WITH additions AS (
    SELECT request_id, entry_no, entry.study, entry.sample_id, entry.global_sample_id, entry.clinical_id
    FROM (
        SELECT request_id, generate_subscripts(entries, 1) AS entry_no, unnest(entries) AS entry
        FROM id_requests WHERE request_kind = 'add'
    )
)
SELECT request_id, entry_no, a.study, a.sample_id, e.sample_id AS registered_sample_id,
       CASE WHEN a.sample_id = e.sample_id AND a.global_sample_id = e.global_sample_id
            THEN if(a.clinical_id IS NOT DISTINCT FROM e.clinical_id, 'identical', 'both_ids')
            WHEN a.sample_id = e.sample_id THEN 'sample_id'
            ELSE 'global_sample_id' END AS collision
FROM additions a
JOIN id_registry e ON e.study = a.study
WHERE e.sample_id = a.sample_id OR e.global_sample_id = a.global_sample_id
