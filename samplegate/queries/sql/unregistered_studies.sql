WITH mentions AS (
    SELECT study, true AS is_submission FROM submissions
    UNION ALL
    SELECT study, false FROM master_samples WHERE study IS NOT NULL
)
SELECT study, coalesce(s.study_family, study) AS study_family,
       count(*) FILTER (is_submission) AS n_submissions, count(*) FILTER (NOT is_submission) AS n_master_rows
FROM mentions LEFT JOIN studies s USING (study)
WHERE coalesce(s.study_family, study) NOT IN (SELECT study FROM id_registry)
GROUP BY ALL
