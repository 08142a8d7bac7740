SELECT column_name,
       count(*) FILTER (is_cell AND cell IS NULL) AS n_null,
       count(*) FILTER (cell IN (
           '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan',
           '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
       )) AS n_disguised,
       count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS n_padded,
       count(*) FILTER (regexp_matches(cell, '[^\x00-\x7F]')) AS n_non_ascii,
       count(DISTINCT cell) AS n_distinct,
       max(length(cell)) AS max_length
FROM (SELECT column_name FROM (DESCRIBE master_samples))
LEFT JOIN (
    SELECT *, true AS is_cell FROM master_samples UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
) USING (column_name)
GROUP BY column_name
