-- Append, merge, append: the merge leaves only its last change of each account that it touches.
WITH entries AS (
    SELECT *, 'S' AS op, 0 AS run FROM account_snapshot
    UNION ALL BY NAME
    SELECT DISTINCT *, CASE
        WHEN commit_ts < TIMESTAMPTZ '2024-10-08 00:00:00+00' THEN 1
        WHEN commit_ts < TIMESTAMPTZ '2024-10-22 00:00:00+00' THEN 2
        ELSE 3 END AS run
    FROM account_changes
), merged AS (
    FROM entries WHERE run = 2
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC, row_seq DESC) = 1
)
SELECT account_id, lsn, row_seq, if(op = 'D', commit_ts, NULL) AS deleted_ts,
    first_name, last_name, email, plan_name, balance, notes
FROM (
    FROM entries WHERE run = 3 OR account_id NOT IN (SELECT account_id FROM merged)
    UNION ALL
    FROM merged WHERE op != 'D'
)
