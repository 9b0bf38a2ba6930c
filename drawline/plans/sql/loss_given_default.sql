with {product_entries}, {moves},
d as (
  select loan_id, arg_min(installment_due_date, installment_id) as default_date from installments
  where lagged_current_default group by loan_id having default_date + 365 <= date '2025-01-01'
),
r as (
  select loan_id, default_date, coalesce(sum(delta) filter (accounting_date < default_date), 0) as exposure,
    -coalesce(sum(delta) filter (activity_type in ('payment', 'reversal') and accounting_date >= default_date and accounting_date < default_date + 365), 0) as repaid
  from d join moves using (loan_id) group by all having exposure > 0
)
select loan_id, default_date, cast(exposure as decimal(38,2)) as exposure, cast(greatest(0, least(repaid, exposure)) as decimal(38,2)) as recovered,
  cast(exposure - greatest(0, least(repaid, exposure)) as decimal(38,2)) as loss,
  (exposure - greatest(0, least(repaid, exposure)))::double / exposure::double as loss_rate
from r
