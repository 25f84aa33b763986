-- Every row event of the fleet schema whose transaction the saved executed set doesn't hold, once.
WITH entries AS (
    SELECT string_split(unnest(string_split(regexp_replace(lower(state_value), '\s', '', 'g'), ',')), ':') AS parts
    FROM log_state
    WHERE state_key = 'mysql_last_gtid_set'
), executed AS (
    SELECT parts[1] AS server_uuid, string_split(unnest(parts[2:]), '-') AS ends FROM entries
), row_events AS (
    SELECT DISTINCT table_name, gtid, event_kind, len(row_images) AS row_changes,
        try_cast(string_split(log_file, '.')[-1] AS BIGINT) * 4294967296 + log_pos AS lsn,
        string_split(regexp_extract(regexp_replace(lower(gtid), '\s', '', 'g'), '^[^:]+:[0-9]{1,18}$'), ':') AS id
    FROM binlog_events
    WHERE schema_name = 'fleet' AND table_name IS NOT NULL AND event_kind IN ('write', 'update', 'delete')
)
SELECT table_name, lsn, gtid, row_changes, if(event_kind = 'delete', 0, row_changes) AS new_images
FROM row_events
ANTI JOIN executed
    ON id[1] = server_uuid AND id[2]::BIGINT BETWEEN try_cast(ends[1] AS BIGINT) AND try_cast(ends[-1] AS BIGINT)
WHERE row_changes > 0
