WITH known AS (FROM submitted_samples UNION ALL BY NAME FROM master_samples)
SELECT participant_id, column_name, count(DISTINCT [cell]) AS n_values,
       count(DISTINCT [cell]) FILTER (submission_id IS NULL) AS n_master_values,
       count(submission_id) AS n_streamed
FROM known UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    study_type, phenotype, biological_sex_for_qc, race_for_qc, family_history_for_qc, region_for_qc
))
WHERE participant_id IS NOT NULL
GROUP BY participant_id, column_name
HAVING n_values > 1 AND n_streamed > 0
