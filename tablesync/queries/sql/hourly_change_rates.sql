-- Distinct row events and their rows per table and hour.
SELECT schema_name, table_name, to_timestamp(event_ts - event_ts % 3600) AS hour_start,
    count(*) AS event_count,
    sum(if(event_kind = 'write', row_count, 0))::BIGINT AS rows_written,
    sum(if(event_kind = 'update', row_count, 0))::BIGINT AS rows_updated,
    sum(if(event_kind = 'delete', row_count, 0))::BIGINT AS rows_deleted,
    max(epoch_us(landed_at) - event_ts * 1000000) AS max_delay_us
FROM (SELECT DISTINCT ON (log_file, log_pos) *, coalesce(len(row_images), 0) AS row_count FROM binlog_events)
WHERE event_kind IN ('write', 'update', 'delete')
GROUP BY ALL
