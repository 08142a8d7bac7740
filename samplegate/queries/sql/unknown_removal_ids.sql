WITH links AS (FROM studies WHERE study != study_family),
removals AS (
    SELECT request_id, study, unnest(sample_ids) AS sample_id FROM id_requests WHERE request_kind = 'remove'
),
aimed AS (
    SELECT request_id, coalesce(sibling.study, r.study) AS target_study, sample_id
    FROM removals r LEFT JOIN links own USING (study) LEFT JOIN links sibling USING (study_family)
)
SELECT a.*, count(*) AS n_listed
FROM aimed a ANTI JOIN id_registry e ON e.study = a.target_study AND e.sample_id = a.sample_id
WHERE target_study IN (SELECT study FROM id_registry)
GROUP BY ALL
