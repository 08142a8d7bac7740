WITH owners AS (
    SELECT submission_id, study AS assigned_study, coalesce(study_family, study) AS family
    FROM submissions LEFT JOIN studies USING (study)
),
compared AS (
    SELECT r.*, e.study IS NULL AS is_unknown, e.clinical_id IS DISTINCT FROM r.clinical_id AS other_clinical,
           replace(e.global_sample_id, family || '_', assigned_study || '_')
               IS DISTINCT FROM r.global_sample_id AS other_global
    FROM submitted_samples r
    JOIN owners USING (submission_id)
    LEFT JOIN id_registry e ON e.study = family AND e.sample_id = r.sample_id
    WHERE family IN (SELECT study FROM id_registry) AND (assigned_study = family OR assigned_study = r.study)
)
SELECT submission_id, row_no, sample_id, global_sample_id, clinical_id, manifest_id, phenotype,
       CASE WHEN is_unknown THEN 'unknown_sample_id'
            WHEN NOT other_clinical THEN 'global_id_differs'
            WHEN NOT other_global THEN 'clinical_id_differs'
            ELSE 'both_differ' END AS cause
FROM compared WHERE is_unknown OR other_clinical OR other_global
