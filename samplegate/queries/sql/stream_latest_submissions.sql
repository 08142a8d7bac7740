SELECT coalesce(study_family, study) AS study_family, mid, submission_id, study, object_path, submitted_at,
       count(*) OVER batch AS n_claims, min(submitted_at) OVER batch AS first_submitted_at
FROM submissions LEFT JOIN studies s USING (study)
WINDOW batch AS (PARTITION BY coalesce(s.study_family, study), mid)
QUALIFY row_number() OVER (batch ORDER BY submitted_at DESC, submission_id DESC) = 1
