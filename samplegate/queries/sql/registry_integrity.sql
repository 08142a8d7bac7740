WITH counted AS (
    SELECT *, count(global_sample_id) OVER (PARTITION BY study, global_sample_id) AS n_holders
    FROM id_registry LEFT JOIN studies USING (study)
),
tested AS (
    SELECT *, unnest([
        CASE WHEN global_sample_id IS NULL OR clinical_id IS NULL THEN 'null_id' END,
        CASE WHEN n_holders > 1 THEN 'shared_global_id' END,
        CASE WHEN NOT starts_with(global_sample_id, study) THEN 'wrong_prefix' END,
        CASE WHEN regexp_matches(sample_id, '[^A-Za-z0-9 _/().:=-]|\A | \z')
               OR regexp_matches(clinical_id, '[^A-Za-z0-9 _/().:=-]|\A | \z') THEN 'bad_characters' END,
        CASE WHEN study_family != study THEN 'linked_code' END
    ]) AS finding
    FROM counted
)
SELECT study, sample_id, finding, global_sample_id, clinical_id FROM tested WHERE finding IS NOT NULL
