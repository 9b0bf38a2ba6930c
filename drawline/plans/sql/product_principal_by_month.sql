with lr as (
  select a.source_id as loan_id, a.accounting_date, e.amount, da.account as dcd, ca.account as ccd, l.product_id
  from entries e
  join activities a on a.activity_id = e.activity_id
  join activity_types aty on aty.activity_type_id = a.activity_type_id
  join entry_types et on et.entry_type_id = e.entry_type_id
  join accounts da on da.account_id = et.debit_account_id
  join accounts ca on ca.account_id = et.credit_account_id
  join ledgers lg on lg.ledger_id = e.ledger_id
  join loans l on l.loan_id = a.source_id
  where lg.ledger = 'financial'
), grid as (select cast(g as date) as month_start from generate_series(date '2018-01-01', date '2025-01-01', interval 1 month) s(g)),
d as (select product_id, accounting_date,
        case when dcd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end - case when ccd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end as delta
      from lr),
prods as (select distinct product_id from d)
select p.product_id, g.month_start,
  cast(coalesce((select sum(delta) from d where d.product_id is not distinct from p.product_id and d.accounting_date < g.month_start), 0) as decimal(38,2)) as total_principal
from prods p cross join grid g
