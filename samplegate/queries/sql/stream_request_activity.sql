WITH named AS (
    SELECT request_id, request_kind, requested_at, unnest(entries).study AS study
    FROM id_requests WHERE request_kind = 'add'
    UNION ALL
    SELECT request_id, request_kind, requested_at, study
    FROM (SELECT *, unnest(sample_ids) FROM id_requests WHERE request_kind = 'remove')
)
SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_day, study, request_kind,
       count(DISTINCT request_id) AS n_requests, count(*) AS n_ids
FROM named GROUP BY ALL
