SELECT request_id, entry.study, count(*) AS n_ids
FROM (SELECT request_id, unnest(entries) AS entry FROM id_requests WHERE request_kind = 'add')
GROUP BY ALL
