-- Each account's last position, with the values of its last entry that isn't a delete.
WITH entries AS (SELECT *, 'S' AS op FROM account_snapshot UNION ALL BY NAME FROM account_changes),
positions AS (
    SELECT account_id, lsn, row_seq, if(op = 'D', commit_ts, NULL) AS deleted_ts FROM entries
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC NULLS LAST, row_seq DESC) = 1
), last_values AS (
    SELECT account_id, first_name, last_name, email, plan_name, balance, notes FROM entries WHERE op != 'D'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC NULLS LAST, row_seq DESC) = 1
)
SELECT account_id, first_name, last_name, email, plan_name, balance, notes, lsn, row_seq, deleted_ts
FROM positions LEFT JOIN last_values USING (account_id)
