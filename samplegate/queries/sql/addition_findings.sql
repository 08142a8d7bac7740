WITH additions AS (
    SELECT request_id, entry_no, entry.study, entry.sample_id, entry.global_sample_id, entry.clinical_id
    FROM (
        SELECT request_id, generate_subscripts(entries, 1) AS entry_no, unnest(entries) AS entry
        FROM id_requests WHERE request_kind = 'add'
    )
)
SELECT request_id, entry_no, 'missing_id' AS finding, NULL::VARCHAR AS bad_value
FROM additions WHERE study IS NULL OR sample_id IS NULL OR global_sample_id IS NULL
UNION ALL
SELECT request_id, entry_no, 'duplicate_sample_id', sample_id
FROM additions QUALIFY count(study || sample_id) OVER (PARTITION BY request_id, study, sample_id) > 1
UNION ALL
SELECT request_id, entry_no, 'duplicate_global_id', global_sample_id
FROM additions QUALIFY count(global_sample_id) OVER (PARTITION BY request_id, global_sample_id) > 1
UNION ALL
SELECT request_id, entry_no, 'wrong_prefix', global_sample_id
FROM additions WHERE NOT starts_with(global_sample_id, study)
UNION ALL
SELECT request_id, entry_no, 'bad_sample_id', sample_id
FROM additions WHERE regexp_matches(sample_id, '[^A-Za-z0-9 _/().:=-]|\A | \z')
UNION ALL
SELECT request_id, entry_no, 'bad_clinical_id', clinical_id
FROM additions WHERE regexp_matches(clinical_id, '[^A-Za-z0-9 _/().:=-]|\A | \z')
