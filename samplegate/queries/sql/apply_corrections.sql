WITH listed AS (
    SELECT global_sample_id, count(*) AS n_listed, min(clinical_id) AS listed_id FROM id_corrections GROUP BY 1
),
corrected AS (
    SELECT study, global_sample_id, n_listed, m.clinical_id AS old_clinical_id,
           coalesce(if(n_listed = 1, listed_id, NULL), m.clinical_id) AS clinical_id
    FROM master_samples m LEFT JOIN listed USING (global_sample_id)
)
SELECT * EXCLUDE (n_listed),
       CASE WHEN n_listed > 1 THEN 'repeated_correction'
            WHEN clinical_id IS DISTINCT FROM old_clinical_id THEN 'corrected'
            ELSE 'unchanged' END AS outcome
FROM corrected
