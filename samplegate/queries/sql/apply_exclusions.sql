WITH listed AS (
    SELECT nullif(regexp_replace(line_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS global_sample_id
    FROM exclusion_lines
),
excluded AS (FROM master_samples SEMI JOIN listed USING (global_sample_id))
SELECT study, participant_id, global_sample_id, sample_id,
       CASE WHEN global_sample_id IN (SELECT global_sample_id FROM excluded) THEN 'excluded'
            WHEN participant_id IN (SELECT participant_id FROM excluded) THEN 'exempt'
            ELSE 'kept' END AS disposition
FROM master_samples
