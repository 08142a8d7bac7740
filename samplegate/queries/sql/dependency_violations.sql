WITH assignments AS (
    SELECT submission_id, study, 'arm_type' AS rule_name, study_arm AS given_value, study_type AS assigned_value
    FROM submitted_samples
    UNION ALL
    SELECT submission_id, study, 'diagnosis_phenotype', diagnosis, phenotype FROM submitted_samples
)
SELECT * FROM (SELECT *, count(*) AS n_rows FROM assignments GROUP BY ALL)
WHERE study IS NOT NULL AND given_value IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY submission_id, study, rule_name, given_value) > 1
