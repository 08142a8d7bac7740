WITH master AS (
    SELECT m.*, coalesce(s.study_family, m.study) AS family
    FROM master_samples m LEFT JOIN studies s USING (study)
),
listed AS (
    SELECT nullif(regexp_replace(line_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS global_sample_id
    FROM exclusion_lines
),
fixes AS (
    SELECT global_sample_id, min(clinical_id) AS listed_id FROM id_corrections GROUP BY 1 HAVING count(*) = 1
),
kept AS (
    FROM master
    ANTI JOIN listed USING (global_sample_id)
    ANTI JOIN (FROM master SEMI JOIN listed USING (global_sample_id)) USING (participant_id)
),
compared AS (
    SELECT family, m.sample_id, e.study IS NULL AS is_unknown,
           e.clinical_id IS DISTINCT FROM coalesce(listed_id, m.clinical_id) AS other_clinical,
           replace(e.global_sample_id, family || '_', m.study || '_')
               IS DISTINCT FROM m.global_sample_id AS other_global
    FROM kept m
    LEFT JOIN fixes USING (global_sample_id)
    LEFT JOIN id_registry e ON e.study = family AND e.sample_id = m.sample_id
    WHERE m.study IS NOT NULL AND m.sample_id IS NOT NULL
)
SELECT family AS study_family, sample_id,
       CASE WHEN is_unknown THEN 'not_registered'
            WHEN NOT other_clinical THEN 'global_id_differs'
            WHEN NOT other_global THEN 'clinical_id_differs'
            ELSE 'both_differ' END AS gap,
       count(*) AS n_master_rows
FROM compared WHERE is_unknown OR other_clinical OR other_global
GROUP BY ALL
UNION ALL
SELECT e.study, e.sample_id, 'not_in_master', 0
FROM id_registry e ANTI JOIN master m ON m.family = e.study AND m.sample_id = e.sample_id
