WITH choices AS (
    SELECT s.study, u.object_path, octet_length(u.workbook) AS n_bytes,
           NOT starts_with(u.object_path, s.study || '/' || s.study) AS is_shared_folder
    FROM studies s
    JOIN uploads u ON starts_with(u.object_path, s.study || '/' || s.study)
                   OR starts_with(u.object_path, split_part(s.study, '-', 1) || '/' || s.study)
)
SELECT study, object_path, is_shared_folder,
       row_number() OVER (PARTITION BY study ORDER BY is_shared_folder, object_path) AS choice_no, n_bytes
FROM choices
