-- Row counts and disagreeing keys of the mirror and the export, per table.
WITH shop AS (
    SELECT table_name, list(column_name ORDER BY column_no) AS names,
        list(column_no ORDER BY key_no) FILTER (key_no > 0) AS key_places
    FROM source_catalog
    WHERE db_kind = 'postgres' AND schema_name = 'shop' AND table_type = 'BASE TABLE'
    GROUP BY table_name
), keyed AS (
    SELECT *, list_reduce([cells[place] FOR place IN key_places], lambda joined, cell: joined || '|' || cell)
        AS row_key
    FROM (
        SELECT *, 'source' AS side FROM snapshot_rows WHERE db_kind = 'postgres' AND schema_name = 'shop'
        UNION ALL BY NAME
        SELECT *, 'mirror' AS side FROM mirror_rows
    ) JOIN shop USING (table_name)
), standing AS (
    SELECT *, count(*) OVER (PARTITION BY side, table_name, row_key) AS copies
    FROM keyed WHERE row_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY side, table_name, row_key ORDER BY load_no DESC, row_id DESC) = 1
), pairs AS (
    SELECT table_name, row_key, s.row_id AS source_row_id, m.row_id AS mirror_row_id, m.copies,
        list_filter(s.names, lambda name, place: s.cells[place] IS DISTINCT FROM m.cells[place]) AS changed,
        CASE WHEN m.row_id IS NULL THEN 'I' WHEN s.row_id IS NULL THEN 'D' WHEN len(changed) > 0 THEN 'U' END
            AS op
    FROM (FROM standing WHERE side = 'source') AS s
    FULL JOIN (FROM standing WHERE side = 'mirror') AS m USING (table_name, row_key)
), sizes AS (
    SELECT table_name, count(*) FILTER (side = 'source') AS source_count,
        count(*) FILTER (side = 'mirror') AS mirror_count
    FROM shop LEFT JOIN keyed USING (table_name)
    GROUP BY table_name
), findings AS (
    SELECT table_name, count(*) FILTER (op = 'I') AS missing_keys, count(*) FILTER (op = 'D') AS extra_keys,
        count(*) FILTER (op = 'U') AS differing_keys, count(*) FILTER (copies > 1) AS repeated_keys
    FROM shop LEFT JOIN pairs USING (table_name)
    WHERE key_places IS NOT NULL
    GROUP BY table_name
)
SELECT table_name,
    CASE
        WHEN source_count > 0 AND mirror_count = 0 THEN 'missing'
        WHEN source_count != mirror_count OR missing_keys + extra_keys + differing_keys + repeated_keys > 0
            THEN 'differs'
        ELSE 'ok'
    END AS status,
    source_count, mirror_count, missing_keys, extra_keys, differing_keys, repeated_keys
FROM sizes LEFT JOIN findings USING (table_name)
