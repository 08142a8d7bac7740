SELECT submission_id, row_no, column_name, bad_value
FROM submitted_samples UNPIVOT (bad_value FOR column_name IN (
    age, age_of_onset, age_at_diagnosis, age_at_death, age_at_last_follow_up
))
WHERE NOT regexp_full_match(bad_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?')
