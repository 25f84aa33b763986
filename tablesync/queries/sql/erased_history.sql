-- Finds each entry's next delete, and walks back from the early deletes that were no key change.
WITH RECURSIVE entries AS (
    SELECT *, coalesce(lsn::HUGEINT * 4294967296 + row_seq, -1e30::HUGEINT) AS place
    FROM (SELECT *, 'S' AS op FROM account_snapshot UNION ALL BY NAME SELECT DISTINCT * FROM account_changes)
), followed AS (
    SELECT *, min(place) FILTER (op = 'D') OVER (PARTITION BY account_id ORDER BY place DESC) AS next_delete
    FROM entries
), deletes AS (
    SELECT gone.place, gone.commit_ts, arrival.place IS NOT NULL AS is_move, arrival.next_delete
    FROM followed AS gone LEFT JOIN followed AS arrival
        ON arrival.op = 'I' AND arrival.place = gone.place + 1 AND arrival.moved_from = gone.account_id
    WHERE gone.op = 'D'
), erasing AS (
    SELECT place FROM deletes WHERE NOT is_move AND commit_ts < TIMESTAMPTZ '2024-10-22 00:00:00+00'
    UNION ALL
    SELECT deletes.place FROM deletes JOIN erasing ON deletes.next_delete = erasing.place
)
SELECT account_id, lsn, row_seq, op, erasing.place IS NOT NULL AS erased,
    if(erased, NULL, first_name) AS first_name, if(erased, NULL, last_name) AS last_name,
    if(erased, NULL, email) AS email, plan_name, balance, if(erased, NULL, notes) AS notes
FROM followed LEFT JOIN erasing ON followed.next_delete = erasing.place
