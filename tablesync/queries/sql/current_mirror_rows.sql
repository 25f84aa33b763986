-- The last loaded row of each key in the mirror.
WITH shop AS (
    SELECT table_name, list(column_name ORDER BY column_no) AS names,
        list(column_no ORDER BY key_no) FILTER (key_no > 0) AS key_places
    FROM source_catalog
    WHERE db_kind = 'postgres' AND schema_name = 'shop' AND table_type = 'BASE TABLE'
    GROUP BY table_name
)
SELECT table_name,
    list_reduce([cells[place] FOR place IN key_places], lambda joined, cell: joined || '|' || cell) AS row_key,
    row_id, load_no, array_to_string([coalesce(cell, '\N') FOR cell IN cells], '|') AS row_text,
    count(*) OVER (PARTITION BY table_name, row_key) AS versions
FROM mirror_rows JOIN shop USING (table_name)
QUALIFY row_key IS NOT NULL
    AND row_number() OVER (PARTITION BY table_name, row_key ORDER BY load_no DESC, row_id DESC) = 1
