SELECT participant_id, column_name, split_part(participant_id, '_', 1) AS study,
       count(DISTINCT [cell]) AS n_values, count(*) AS n_samples,
       list(cell ORDER BY replicate_no NULLS LAST, global_sample_id NULLS LAST, cell NULLS LAST)[-1]
           AS replacing_value
FROM master_samples UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    study_type, phenotype, biological_sex_for_qc, race_for_qc, family_history_for_qc, region_for_qc
))
WHERE participant_id IS NOT NULL
GROUP BY participant_id, column_name
HAVING n_values > 1
