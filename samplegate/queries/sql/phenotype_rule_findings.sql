WITH tested AS (
    SELECT *, unnest([
        CASE WHEN study_type = 'Monogenic' AND phenotype IS DISTINCT FROM 'Control'
                  AND family_history_for_qc IS NULL THEN 'monogenic_history' END,
        CASE WHEN phenotype = 'LBD' AND study_type IS DISTINCT FROM 'Brain Bank' THEN 'lbd' END,
        CASE WHEN phenotype = 'Prodromal' AND study_type IS DISTINCT FROM 'Prodromal' THEN 'prodromal' END,
        CASE WHEN phenotype = 'Control' AND study_type = 'Prodromal' THEN 'control_in_prodromal' END
    ]) AS rule_name
    FROM submitted_samples
)
SELECT submission_id, row_no, rule_name,
       if(rule_name = 'control_in_prodromal', 'warning', 'error') AS severity,
       global_sample_id, study_type, phenotype
FROM tested WHERE rule_name IS NOT NULL
