-- The rows of each table's newest extract that arrived whole, from its first such delivery.
WITH landed AS (
    SELECT DISTINCT * FROM extract_rows
), chosen AS (
    SELECT table_name, extract_no, load_no
    FROM extract_files LEFT JOIN (SELECT file_id, count(*) AS found FROM landed GROUP BY file_id) USING (file_id)
    GROUP BY table_name, extract_no, load_no
    HAVING bool_and(row_count IS NOT DISTINCT FROM coalesce(found, 0))
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY extract_no DESC, load_no) = 1
), shop AS (
    SELECT table_name, list(column_name ORDER BY column_no) AS names
    FROM source_catalog
    WHERE db_kind = 'postgres' AND schema_name = 'shop' AND table_type = 'BASE TABLE'
    GROUP BY table_name
)
SELECT table_name, row_id, extract_no, load_no, cells[list_position(names, 'email')] AS email,
    try_cast(cells[list_position(names, 'amount')] AS DECIMAL(12, 2)) AS amount,
    try_cast(cells[list_position(names, 'quantity')] AS BIGINT) AS quantity
FROM chosen JOIN extract_files USING (table_name, extract_no, load_no) JOIN landed USING (file_id)
    JOIN shop USING (table_name)
