-- Compares each account's state at the end of a day with its state before that day.
WITH entries AS (
    SELECT *, make_timestamp(epoch_us(commit_ts))::DATE AS commit_day,
        if(op = 'D', NULL, row(first_name, last_name, email, plan_name, balance, notes)) AS state
    FROM (SELECT *, 'S' AS op FROM account_snapshot UNION ALL BY NAME SELECT DISTINCT * FROM account_changes)
), days AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, commit_day) AS change_count
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY account_id, commit_day ORDER BY lsn DESC, row_seq DESC) = 1
)
SELECT account_id, commit_day,
    CASE WHEN state_before IS NULL THEN 'I' WHEN state IS NULL THEN 'D' ELSE 'U' END AS net_op,
    change_count, lsn, first_name, last_name, email, plan_name, balance, notes
FROM (SELECT *, lag(state) OVER (PARTITION BY account_id ORDER BY commit_day NULLS FIRST) AS state_before FROM days)
WHERE commit_day IS NOT NULL AND state IS DISTINCT FROM state_before
