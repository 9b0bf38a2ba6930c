with {product_entries},
d as (
  select loan_id, accounting_date,
         case when dcd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end
         - case when ccd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end as delta
  from product_entries
),
days as (select loan_id, accounting_date, sum(delta) as day_delta from d where accounting_date is not null group by all)
select x.loan_id, x.accounting_date, cast(x.day_delta as decimal(38,2)) as day_delta,
  cast((select sum(delta) from d where d.loan_id = x.loan_id and d.accounting_date <= x.accounting_date) as decimal(38,2)) as closing_principal
from days x
