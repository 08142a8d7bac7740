WITH master AS (
    SELECT m.*, coalesce(s.study_family, m.study) AS family
    FROM master_samples m LEFT JOIN studies s USING (study)
),
owners AS (
    SELECT submission_id, study AS assigned_study, coalesce(study_family, study) AS family
    FROM submissions LEFT JOIN studies USING (study)
),
submitted AS (FROM submitted_samples JOIN owners USING (submission_id)),
clashes AS (
    SELECT submission_id, row_no, 'sample_id_reused' AS clash, sample_id AS shared_value
    FROM submitted JOIN master USING (family, sample_id)
    UNION ALL
    SELECT submission_id, row_no, 'global_id_reused', global_sample_id
    FROM submitted JOIN master USING (family, global_sample_id)
    UNION ALL
    SELECT submission_id, row_no, 'other_clinical_id', participant_id
    FROM submitted r JOIN master m USING (family, participant_id) WHERE r.clinical_id != m.clinical_id
    UNION ALL
    SELECT submission_id, row_no, 'other_participant_id', clinical_id
    FROM submitted r JOIN master m USING (family, clinical_id) WHERE r.participant_id != m.participant_id
)
SELECT *, count(*) AS n_master_rows FROM clashes GROUP BY ALL
