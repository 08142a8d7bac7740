WITH ages AS (
    SELECT DISTINCT participant_id, column_name, try_cast(cell AS DOUBLE) AS number
    FROM master_samples
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (age_of_onset, age_at_diagnosis, age_at_death))
    WHERE participant_id IS NOT NULL
      AND (cell IS NULL OR regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?'))
)
SELECT participant_id, column_name, count(*) AS n_values, min(number) AS min_age, max(number) AS max_age,
       count(number) < count(*) AS has_null
FROM ages
GROUP BY ALL
HAVING n_values > 1
