WITH master AS (
    SELECT m.*, coalesce(s.study_family, m.study) AS family
    FROM master_samples m LEFT JOIN studies s USING (study)
),
owners AS (
    SELECT submission_id, study AS assigned_study, coalesce(study_family, study) AS family
    FROM submissions LEFT JOIN studies USING (study)
),
pooled AS (
    SELECT *, true AS is_submitted FROM submitted_samples
    UNION ALL BY NAME
    SELECT *, false AS is_submitted FROM master JOIN owners USING (family)
),
conflicts AS (
    SELECT submission_id, column_name, count(DISTINCT [cell]) FILTER (NOT is_submitted) <= 1 AS is_new
    FROM pooled UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        study_type, phenotype, biological_sex_for_qc, race_for_qc, family_history_for_qc, region_for_qc
    ))
    WHERE participant_id IS NOT NULL
    GROUP BY submission_id, column_name, participant_id
    HAVING bool_or(is_submitted) AND count(DISTINCT [cell]) > 1
),
checks AS (
    SELECT submission_id, unnest([
        'study_type', 'phenotype', 'biological_sex_for_qc', 'race_for_qc', 'family_history_for_qc', 'region_for_qc'
    ]) AS column_name
    FROM submissions
)
SELECT submission_id, column_name, if(count(is_new) > 0, 'FAIL', 'PASS') AS verdict,
       count(is_new) AS n_conflicts, count(*) FILTER (is_new) AS n_new
FROM checks LEFT JOIN conflicts USING (submission_id, column_name)
GROUP BY submission_id, column_name
