with legs as (
  select lg.ledger, a.accounting_date, da.account, e.amount, true as is_debit
  from entries e join activities a on a.activity_id = e.activity_id
  join entry_types et on et.entry_type_id = e.entry_type_id
  join accounts da on da.account_id = et.debit_account_id
  join accounts ca on ca.account_id = et.credit_account_id
  join ledgers lg on lg.ledger_id = e.ledger_id
  union all
  select lg.ledger, a.accounting_date, ca.account, e.amount, false
  from entries e join activities a on a.activity_id = e.activity_id
  join entry_types et on et.entry_type_id = e.entry_type_id
  join accounts da on da.account_id = et.debit_account_id
  join accounts ca on ca.account_id = et.credit_account_id
  join ledgers lg on lg.ledger_id = e.ledger_id
),
s as (select ledger, account,
        cast(coalesce(sum(amount) filter (where is_debit), 0) as decimal(38,2)) as debits,
        cast(coalesce(sum(amount) filter (where not is_debit), 0) as decimal(38,2)) as credits
      from legs where accounting_date < date '2025-01-01' group by ledger, account)
select ledger, account, debits, credits, cast(debits - credits as decimal(38,2)) as net from s
