WITH pairs AS (
    SELECT study, 'biological_sex_for_qc' AS column_name, sex AS raw_value, biological_sex_for_qc AS coded
    FROM master_samples
    UNION ALL SELECT study, 'race_for_qc', race, race_for_qc FROM master_samples
    UNION ALL SELECT study, 'family_history_for_qc', family_history_pd, family_history_for_qc FROM master_samples
    UNION ALL SELECT study, 'region_for_qc', region_text, region_for_qc FROM master_samples
),
counted AS (SELECT *, count(*) AS n FROM pairs WHERE study || raw_value || coded IS NOT NULL GROUP BY ALL)
SELECT study, column_name, raw_value, first(coded ORDER BY n DESC, coded) AS usual_value,
       sum(n)::BIGINT AS n_rows, (sum(n) - max(n))::BIGINT AS n_other, count(*) AS n_values
FROM counted GROUP BY ALL
