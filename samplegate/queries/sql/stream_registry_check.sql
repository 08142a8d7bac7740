WITH checked AS (
    SELECT r.study, submission_id, EXISTS (
        FROM id_registry e
        WHERE e.study = coalesce(s.study_family, r.study) AND e.sample_id = r.sample_id
          AND e.clinical_id IS NOT DISTINCT FROM r.clinical_id
          AND replace(e.global_sample_id, e.study || '_', r.study || '_') IS NOT DISTINCT FROM r.global_sample_id
    ) AS is_matched
    FROM submitted_samples r LEFT JOIN studies s USING (study)
)
SELECT study, count(*) AS n_rows, count(*) FILTER (NOT is_matched) AS n_unmatched,
       count(DISTINCT submission_id) FILTER (NOT is_matched) AS n_submissions_affected
FROM checked GROUP BY study
