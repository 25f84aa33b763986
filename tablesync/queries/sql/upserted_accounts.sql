-- Each account's last insert or update of its last daily load, else its snapshot row.
SELECT account_id, first_name, last_name, email, plan_name, balance, notes, lsn, load_day
FROM (
    FROM account_snapshot
    UNION ALL BY NAME
    SELECT *, make_timestamp(epoch_us(landed_at))::DATE AS load_day FROM account_changes WHERE op != 'D'
)
QUALIFY row_number() OVER (
    PARTITION BY account_id ORDER BY load_day DESC NULLS LAST, lsn DESC, row_seq DESC
) = 1
