WITH listed AS (
    SELECT nullif(regexp_replace(line_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS global_sample_id
    FROM exclusion_lines
)
SELECT (3 - grouping(study_type) - grouping(phenotype) - grouping(biological_sex_for_qc))::INT AS group_depth,
       study_type, phenotype, biological_sex_for_qc, count(*) AS n_samples,
       count(DISTINCT participant_id) AS n_participants, count(DISTINCT study) AS n_studies
FROM master_samples ANTI JOIN listed USING (global_sample_id)
GROUP BY ROLLUP (study_type, phenotype, biological_sex_for_qc)
HAVING count(*) > 0
