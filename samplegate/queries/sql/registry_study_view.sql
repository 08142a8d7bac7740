SELECT s.study, e.sample_id,
       replace(e.global_sample_id, s.study_family || '_', s.study || '_') AS global_sample_id, e.clinical_id
FROM studies s JOIN id_registry e ON e.study = s.study_family
