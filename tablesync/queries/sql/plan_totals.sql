-- Totals per plan over the current accounts.
SELECT plan_name, count(*) AS account_count, count(balance) AS balance_count, sum(balance) AS balance_sum
FROM (
    FROM (SELECT *, 'S' AS op FROM account_snapshot UNION ALL BY NAME FROM account_changes)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC NULLS LAST, row_seq DESC) = 1
)
WHERE op != 'D'
GROUP BY plan_name
