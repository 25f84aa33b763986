-- The snapshot and every distinct change, with the commit time on tombstones.
SELECT account_id, lsn, row_seq, op, if(op = 'D', commit_ts, NULL) AS deleted_ts,
    first_name, last_name, email, plan_name, balance, notes
FROM (SELECT *, 'S' AS op FROM account_snapshot UNION ALL BY NAME SELECT DISTINCT * FROM account_changes)
