-- The row events after the saved position, up to the saved end.
WITH saved AS (
    SELECT state_key,
        try_cast(regexp_extract(state_value, '\.(\d+):\d+$', 1) AS BIGINT) * 4294967296
            + try_cast(split_part(state_value, ':', -1) AS BIGINT) AS position
    FROM log_state
)
SELECT DISTINCT log_file, log_pos, split_part(log_file, '.', -1)::BIGINT * 4294967296 + log_pos AS lsn,
    event_kind, schema_name, table_name, to_timestamp(event_ts) AS event_time,
    coalesce(len(row_images), 0)::INT AS row_count
FROM binlog_events
WHERE event_kind IN ('write', 'update', 'delete')
    AND lsn > coalesce(
        (SELECT position FROM saved WHERE state_key = 'mysql_last_position'),
        (SELECT position FROM saved WHERE state_key = 'mysql_init_position'),
        0
    )
    AND lsn <= coalesce((SELECT position FROM saved WHERE state_key = 'mysql_end_position'), lsn)
