-- All entries from the horizon on, and each account's last earlier one unless it is a delete.
SELECT account_id, lsn, row_seq, op, commit_ts,
    op = 'S' OR commit_ts < TIMESTAMPTZ '2024-10-22 00:00:00+00' AS is_base,
    first_name, last_name, email, plan_name, balance, notes
FROM (SELECT *, 'S' AS op FROM account_snapshot UNION ALL BY NAME SELECT DISTINCT * FROM account_changes)
QUALIFY NOT is_base OR (
    op != 'D'
    AND row_number() OVER (PARTITION BY account_id, is_base ORDER BY lsn DESC NULLS LAST, row_seq DESC) = 1
)
