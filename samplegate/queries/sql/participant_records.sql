WITH listed AS (
    SELECT nullif(regexp_replace(line_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS global_sample_id
    FROM exclusion_lines
),
fixes AS (
    SELECT global_sample_id, min(clinical_id) AS listed_id FROM id_corrections GROUP BY 1 HAVING count(*) = 1
),
cleaned AS (
    SELECT * REPLACE (coalesce(listed_id, clinical_id) AS clinical_id)
    FROM master_samples LEFT JOIN fixes USING (global_sample_id) ANTI JOIN listed USING (global_sample_id)
    WHERE participant_id IS NOT NULL
),
settled AS (
    SELECT participant_id, column_name, count(*) AS n_samples, count(DISTINCT [cell]) AS n_values,
           list(cell ORDER BY replicate_no NULLS LAST, global_sample_id NULLS LAST, cell NULLS LAST)[-1] AS last
    FROM cleaned UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        clinical_id, study_type, phenotype, biological_sex_for_qc, race_for_qc, family_history_for_qc, region_for_qc
    ))
    GROUP BY participant_id, column_name
)
SELECT participant_id, split_part(participant_id, '_', 1) AS study,
       max(last) FILTER (column_name = 'clinical_id') AS clinical_id,
       max(last) FILTER (column_name = 'study_type') AS study_type,
       max(last) FILTER (column_name = 'phenotype') AS phenotype,
       max(last) FILTER (column_name = 'biological_sex_for_qc') AS biological_sex_for_qc,
       max(last) FILTER (column_name = 'race_for_qc') AS race_for_qc,
       max(last) FILTER (column_name = 'family_history_for_qc') AS family_history_for_qc,
       max(last) FILTER (column_name = 'region_for_qc') AS region_for_qc,
       max(n_samples) AS n_samples,
       count(*) FILTER (n_values > 1 AND column_name != 'clinical_id') AS n_conflicting_traits
FROM settled GROUP BY participant_id
