WITH arms AS (
    SELECT submission_id, study_arm, count(DISTINCT [diagnosis]) AS n_arm_diagnoses
    FROM submitted_samples GROUP BY ALL
)
SELECT submission_id, study_arm, study_type, diagnosis, phenotype, count(*) AS n_samples,
       n_arm_diagnoses, n_arm_diagnoses > 1 AS warn_arm
FROM submitted_samples JOIN arms USING (submission_id, study_arm)
WHERE study_type IS NOT NULL AND diagnosis IS NOT NULL AND phenotype IS NOT NULL
GROUP BY ALL
