SELECT submission_id, study, sample_id, count(*) AS n_rows, count(DISTINCT [global_sample_id]) AS n_global_ids,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM submitted_samples
WHERE study IS NOT NULL AND sample_id IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
