-- Every entry but a delete opens a version, which the account's next entry closes.
WITH linked AS (
    SELECT *, lead(lsn) OVER account AS to_lsn, lead(commit_ts) OVER account AS valid_to
    FROM (SELECT *, 'S' AS op FROM account_snapshot UNION ALL BY NAME SELECT DISTINCT * FROM account_changes)
    WINDOW account AS (PARTITION BY account_id ORDER BY lsn NULLS FIRST, row_seq)
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY lsn NULLS FIRST, row_seq) AS version_no,
    first_name, last_name, email, plan_name, balance, notes,
    lsn AS from_lsn, to_lsn, commit_ts AS valid_from, valid_to, to_lsn IS NULL AS is_current
FROM linked
WHERE op != 'D'
