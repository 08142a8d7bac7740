SELECT object_path,
       nullif(regexp_extract(object_path, 'selfQC(V[0-9]+)?_([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{6,8})'), '') AS tag,
       CASE WHEN tag IS NULL THEN 'no_tag'
            WHEN contains(object_path, '_selfQCV2_') THEN 'v2'
            WHEN contains(object_path, '_selfQCV3_') THEN 'v3'
            ELSE 'bad_version' END AS status,
       study || '_' || tag || '_' || mid || '.csv' AS filename,
       coalesce(study_family, study) || '/' || study || '_' || tag || '_' || mid || '.csv' AS target_path
FROM uploads LEFT JOIN studies USING (study)
