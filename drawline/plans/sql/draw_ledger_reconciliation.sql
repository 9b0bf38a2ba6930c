with f as (
  select loan_id, funding_date as day, sum(amount) as funded from draw_requests
  where pending = false and funding_date is not null group by all),
b as (
  select a.source_id as loan_id, a.effective_date as day, sum(e.amount) as booked
  from entries e join activities a on a.activity_id = e.activity_id
  join activity_types t on t.activity_type_id = a.activity_type_id
  join entry_types et on et.entry_type_id = e.entry_type_id
  join accounts da on da.account_id = et.debit_account_id
  join accounts ca on ca.account_id = et.credit_account_id
  join ledgers lg on lg.ledger_id = e.ledger_id
  where t.activity_type = 'draw' and da.account = 'principal_current' and lg.ledger = 'financial' group by all)
select coalesce(f.loan_id, b.loan_id) as loan_id, coalesce(f.day, b.day) as day,
  cast(coalesce(f.funded, 0) as decimal(38,2)) as funded_amount, cast(coalesce(b.booked, 0) as decimal(38,2)) as booked_amount,
  cast(coalesce(b.booked, 0) - coalesce(f.funded, 0) as decimal(38,2)) as difference
from f full outer join b on f.loan_id = b.loan_id and f.day = b.day
