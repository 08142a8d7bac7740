WITH lines AS (
    SELECT 'corrections' AS list_name, global_sample_id, clinical_id FROM id_corrections
    UNION ALL
    SELECT 'exclusions', nullif(regexp_replace(line_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''), NULL
    FROM exclusion_lines
),
listed AS (
    SELECT list_name, global_sample_id, count(*) AS n_listed, min(clinical_id) AS listed_id
    FROM lines WHERE global_sample_id IS NOT NULL GROUP BY ALL
)
SELECT list_name, l.global_sample_id, n_listed, count(m.global_sample_id) AS n_master_rows,
       CASE WHEN n_master_rows = 0 THEN 'unknown'
            WHEN n_listed > 1 THEN 'repeated'
            WHEN list_name = 'exclusions' THEN 'active'
            WHEN listed_id IS NULL THEN 'empty'
            WHEN count(*) FILTER (m.clinical_id = listed_id) = n_master_rows THEN 'no_effect'
            ELSE 'active' END AS status
FROM listed l LEFT JOIN master_samples m ON m.global_sample_id = l.global_sample_id
GROUP BY list_name, l.global_sample_id, n_listed, listed_id
