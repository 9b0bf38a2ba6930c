with {product_entries},
d as (
  select loan_id, accounting_date,
         case when dcd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end
         - case when ccd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end as delta
  from product_entries
)
select cast(date_trunc('month', accounting_date) as date) as month,
  cast(sum(case when ccd = 'interest_revenue' then coalesce(amount, 0) else 0 end) - sum(case when dcd = 'interest_revenue' then coalesce(amount, 0) else 0 end) as decimal(38,2)) as interest_income,
  cast(sum(case when ccd = 'fee_revenue' then coalesce(amount, 0) else 0 end) - sum(case when dcd = 'fee_revenue' then coalesce(amount, 0) else 0 end) as decimal(38,2)) as fee_income
from product_entries where accounting_date is not null group by all
