-- Each account's last entry at or before each reporting date, unless it is a delete.
WITH entries AS (
    SELECT *, unnest(['2024-10-08 00:00:00+00', '2024-10-15 00:00:00+00', '2024-10-22 00:00:00+00']::TIMESTAMPTZ[])
        AS as_of
    FROM (SELECT *, 'S' AS op FROM account_snapshot UNION ALL BY NAME FROM account_changes)
)
SELECT as_of, account_id, first_name, last_name, email, plan_name, balance, notes, lsn
FROM entries
WHERE op = 'S' OR commit_ts <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, account_id ORDER BY lsn DESC NULLS LAST, row_seq DESC) = 1
    AND op != 'D'
