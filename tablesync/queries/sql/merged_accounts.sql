-- Each account's last entry, unless it is a delete. Snapshot rows rank below all changes.
SELECT account_id, first_name, last_name, email, plan_name, balance, notes, lsn, row_seq
FROM (SELECT *, 'S' AS op FROM account_snapshot UNION ALL BY NAME FROM account_changes)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC NULLS LAST, row_seq DESC) = 1
    AND op != 'D'
