WITH owners AS (
    SELECT submission_id, study AS assigned_study, coalesce(study_family, study) AS family
    FROM submissions LEFT JOIN studies USING (study)
),
checked AS (
    SELECT submission_id, EXISTS (
        FROM id_registry e
        WHERE e.study = family AND e.sample_id = r.sample_id AND e.clinical_id IS NOT DISTINCT FROM r.clinical_id
          AND replace(e.global_sample_id, family || '_', assigned_study || '_')
              IS NOT DISTINCT FROM r.global_sample_id
    ) AS is_matched
    FROM submitted_samples r JOIN owners USING (submission_id)
    WHERE assigned_study = family OR assigned_study = r.study
),
counted AS (
    SELECT submission_id, family IN (SELECT study FROM id_registry) AS is_known,
           count(is_matched) AS n_rows, count(*) FILTER (NOT is_matched) AS n_missed
    FROM owners LEFT JOIN checked USING (submission_id)
    GROUP BY submission_id, family
)
SELECT submission_id,
       CASE WHEN NOT is_known THEN 'unknown_study' WHEN n_missed > 0 THEN 'unmatched_ids' ELSE 'ok' END AS verdict,
       if(is_known, n_rows, NULL) AS n_checked, if(is_known, n_missed, NULL) AS n_unmatched
FROM counted
