WITH master AS (
    SELECT m.*, coalesce(s.study_family, m.study) AS family
    FROM master_samples m LEFT JOIN studies s USING (study)
),
listed AS (
    SELECT nullif(regexp_replace(line_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS listed_id
    FROM exclusion_lines
),
flagged AS (
    SELECT *,
           list_count([
               study, participant_id, clinical_id, global_sample_id, sample_id, study_type, phenotype,
               study_arm, diagnosis, biological_sex_for_qc, race_for_qc, family_history_for_qc,
               region_for_qc, manifest_id, replicate_no, genotyping_site
           ]) < 16 AS is_incomplete,
           EXISTS (FROM listed WHERE listed_id = m.global_sample_id) AS is_excluded,
           EXISTS (FROM id_registry e WHERE e.study = m.family AND e.sample_id = m.sample_id) AS is_registered
    FROM master m
),
conflicted AS (
    SELECT study FROM master WHERE participant_id IS NOT NULL
    GROUP BY study, participant_id
    HAVING count(DISTINCT [
        study_type, phenotype, biological_sex_for_qc, race_for_qc, family_history_for_qc, region_for_qc
    ]) > 1
),
scores AS (
    SELECT study, count(*) AS n_samples, count(DISTINCT participant_id) AS n_participants,
           count(DISTINCT manifest_id) AS n_batches,
           (SELECT count(*) FROM conflicted c WHERE c.study = f.study) AS n_conflicted,
           count(*) FILTER (is_incomplete) AS n_incomplete, count(*) FILTER (is_excluded) AS n_excluded,
           count(*) FILTER (NOT is_registered) AS n_unregistered,
           count(*) FILTER (is_registered AND NOT is_incomplete AND NOT is_excluded) / count(*) AS clean_share
    FROM flagged f WHERE study IS NOT NULL GROUP BY study
)
SELECT *, rank() OVER (ORDER BY clean_share DESC) AS quality_rank FROM scores
