-- Every copy of a transaction, and whether it is the first whole one of an id outside the initial executed set.
WITH events AS (
    SELECT *, split_part(log_file, '.', -1)::BIGINT * 4294967296 + log_pos AS lsn,
        lower(regexp_replace(gtid, '\s', '', 'g')) AS tidy,
        if(regexp_full_match(tidy, '[0-9a-f-]{36}:\d+'), tidy, gtid) AS id
    FROM failover_events
), servers AS (
    SELECT server_uuid, (row_number() OVER (ORDER BY min(landed_at), server_uuid) - 1)::INT AS epoch
    FROM events GROUP BY server_uuid
), executed AS (
    SELECT split_part(entry, ':', 1) AS origin, unnest(string_split(entry, ':')[2:]) AS span
    FROM (
        SELECT unnest(string_split(lower(regexp_replace(state_value, '\s', '', 'g')), ',')) AS entry
        FROM log_state WHERE state_key = 'mysql_init_gtid_set'
    )
), copies AS (
    SELECT epoch, server_uuid, id, min(lsn) AS first_lsn, count(DISTINCT lsn) AS event_count,
        bool_or(event_kind = 'xid') AS is_whole
    FROM events JOIN servers USING (server_uuid) GROUP BY ALL
)
SELECT epoch, server_uuid, id AS gtid, first_lsn, event_count,
    CASE
        WHEN EXISTS (
            FROM executed WHERE origin = split_part(id, ':', 1) AND try_cast(split_part(id, ':', 2) AS BIGINT)
                BETWEEN split_part(span, '-', 1)::BIGINT AND split_part(span, '-', -1)::BIGINT
        ) THEN 'executed'
        WHEN NOT is_whole THEN 'cut_off'
        WHEN epoch = min(epoch) FILTER (is_whole) OVER (PARTITION BY id) THEN 'applied'
        ELSE 'resent'
    END AS fate
FROM copies
