-- The fleet's row events whose table matches an include glob and no exclude glob.
SELECT DISTINCT log_file, log_pos, table_name, event_kind
FROM binlog_events
WHERE event_kind IN ('write', 'update', 'delete') AND schema_name = 'fleet'
    AND (table_name GLOB 'trips*' OR table_name GLOB '?mp_*' OR table_name GLOB '[a-d]*')
    AND NOT (table_name GLOB 'trips_[!0-9]*' OR table_name GLOB 'tmp_*')
