WITH tagged AS (
    SELECT *,
           nullif(regexp_extract(object_path, 'selfQC(V[0-9]+)?_([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{6,8})'), '') AS tag
    FROM submissions
)
SELECT submission_id,
       count(DISTINCT [r.study]) FILTER (row_no IS NOT NULL) AS n_studies,
       count(DISTINCT [r.manifest_id]) FILTER (row_no IS NOT NULL) AS n_mids,
       count(DISTINCT [r.filename]) FILTER (row_no IS NOT NULL) AS n_filenames,
       bool_and((r.study = s.study) IS TRUE) AS is_study_ok,
       bool_and((r.manifest_id = s.mid) IS TRUE) AS is_mid_ok,
       bool_and((r.filename = s.study || '_' || tag || '_' || s.mid || '.csv') IS TRUE) AS is_filename_ok
FROM tagged s LEFT JOIN submitted_samples r USING (submission_id)
GROUP BY submission_id
