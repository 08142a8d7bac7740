WITH master AS (
    SELECT m.*, coalesce(s.study_family, m.study) AS family
    FROM master_samples m LEFT JOIN studies s USING (study)
),
mids AS (
    SELECT family AS study_family, manifest_id AS mid FROM master WHERE family IS NOT NULL
    UNION
    SELECT split_part(file_path, '/', 1), split_part(replace(split_part(file_path, '/', 2), '.csv', ''), '_', -1)
    FROM finalized_files WHERE file_path LIKE '%/%.csv' AND file_path NOT LIKE '%/%/%'
    UNION
    SELECT study_family, NULL FROM studies
),
numbered AS (
    SELECT *, try_cast(regexp_extract(replace(mid, 'm', ''), '\A[0-9]{1,9}\z') AS BIGINT) AS number FROM mids
)
SELECT study_family, coalesce(max(number), 0) AS last_no, 'm' || (last_no + 1) AS next_mid,
       last_no - count(DISTINCT number) FILTER (number > 0) AS n_skipped,
       coalesce(list(mid ORDER BY mid) FILTER (mid IS NOT NULL AND number IS NULL), []) AS bad_mids,
       last_no >= 99 AS is_exhausted
FROM numbered GROUP BY study_family
