WITH master AS (
    SELECT m.*, coalesce(s.study_family, m.study) AS family
    FROM master_samples m LEFT JOIN studies s USING (study)
),
files AS (
    SELECT file_path, split_part(file_path, '/', 1) AS study_family,
           split_part(replace(split_part(file_path, '/', 2), '.csv', ''), '_', -1) AS mid
    FROM finalized_files WHERE file_path LIKE '%/%.csv' AND file_path NOT LIKE '%/%/%'
)
SELECT *, count(*) OVER (PARTITION BY study_family, mid) > 1 AS is_duplicate,
       NOT EXISTS (FROM master WHERE family = study_family AND manifest_id = mid) AS is_pending
FROM files
