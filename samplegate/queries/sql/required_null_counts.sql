SELECT submission_id, column_name, count(*) - count(cell) AS n_null, count(*) AS n_rows,
       (list(row_no ORDER BY row_no) FILTER (cell IS NULL))[:30] AS first_rows
FROM submitted_samples UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    study, participant_id, clinical_id, global_sample_id, sample_id, study_type, phenotype, study_arm,
    diagnosis, biological_sex_for_qc, race_for_qc, family_history_for_qc, region_for_qc, manifest_id,
    replicate_no, genotyping_site
))
GROUP BY submission_id, column_name
HAVING n_null > 0
