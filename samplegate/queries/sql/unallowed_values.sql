SELECT submission_id, c.column_name, bad_value, count(*) AS n_rows, min(row_no) AS first_row_no
FROM submitted_samples UNPIVOT (bad_value FOR column_name IN (
    study_type, phenotype, biological_sex_for_qc, race_for_qc, family_history_for_qc, region_for_qc,
    manifest_id, replicate_no
)) c
ANTI JOIN vocabularies v ON v.column_name = c.column_name AND v.allowed_value = c.bad_value
GROUP BY ALL
