SELECT study, sample_id, [global_sample_id, clinical_id] AS entry_ids FROM id_registry
