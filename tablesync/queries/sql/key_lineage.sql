-- Links each move to the move that last brought its old key, and walks forward from the unlinked ones.
WITH RECURSIVE inserts AS (
    SELECT DISTINCT lsn, row_seq, account_id, moved_from, lsn::HUGEINT * 4294967296 + row_seq AS place
    FROM account_changes WHERE op = 'I'
), moves AS (
    SELECT move.*, if(arrival.moved_from IS NULL, NULL, arrival.place) AS predecessor
    FROM inserts AS move
    ASOF LEFT JOIN inserts AS arrival ON move.moved_from = arrival.account_id AND move.place > arrival.place
    WHERE move.moved_from IS NOT NULL
), chains AS (
    SELECT *, moved_from AS origin_id, 1::BIGINT AS move_count FROM moves WHERE predecessor IS NULL
    UNION ALL
    SELECT moves.*, origin_id, move_count + 1 FROM moves JOIN chains ON moves.predecessor = chains.place
)
SELECT lsn, row_seq, account_id, moved_from, origin_id, move_count FROM chains
