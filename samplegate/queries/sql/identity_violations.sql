WITH master AS (
    SELECT m.*, coalesce(s.study_family, m.study) AS family
    FROM master_samples m LEFT JOIN studies s USING (study)
),
ids AS (
    SELECT family, study, 'participant_id' AS id_column, participant_id AS id_value, clinical_id AS partner
    FROM master
    UNION ALL
    SELECT family, study, 'clinical_id', clinical_id, participant_id FROM master
)
SELECT family AS study_family, id_column, id_value, count(DISTINCT [partner]) AS n_partners,
       count(*) AS n_rows, count(DISTINCT study) AS n_studies
FROM ids
WHERE study IS NOT NULL AND id_value IS NOT NULL
GROUP BY ALL
HAVING n_partners > 1
