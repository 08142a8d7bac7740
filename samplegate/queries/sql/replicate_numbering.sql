WITH replicates AS (
    SELECT participant_id, if(regexp_full_match(replicate_no, 's[1-9][0-9]?'), replicate_no, NULL) AS valid
    FROM master_samples WHERE participant_id IS NOT NULL
)
SELECT participant_id, count(*) - count(valid) AS n_invalid, count(valid) - count(DISTINCT valid) AS n_repeated,
       coalesce(max(valid[2:]::BIGINT), 0) - count(DISTINCT valid) AS n_skipped,
       max(valid) AS last_by_text, arg_max(valid, valid[2:]::BIGINT) AS last_by_number
FROM replicates
GROUP BY participant_id
HAVING n_invalid > 0 OR n_repeated > 0 OR n_skipped > 0 OR last_by_text != last_by_number
