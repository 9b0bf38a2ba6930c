with {product_entries},
d as (
  select loan_id, accounting_date,
         case when dcd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end
         - case when ccd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end as delta
  from product_entries
)
select activity_id, loan_id, accounting_date,
  cast(coalesce(sum(amount) filter (where ccd in ('principal_current','principal_past_due','principal_called_due')), 0) as decimal(38,2)) as principal_paid,
  cast(coalesce(sum(amount) filter (where ccd in ('interest_current','interest_past_due')), 0) as decimal(38,2)) as interest_paid,
  cast(coalesce(sum(amount) filter (where ccd in ('fee_current','fee_past_due')), 0) as decimal(38,2)) as fee_paid,
  cast(coalesce(sum(amount) filter (where ccd not in ('principal_current','principal_past_due','principal_called_due','interest_current','interest_past_due','fee_current','fee_past_due')), 0) as decimal(38,2)) as other_paid,
  cast(coalesce(sum(amount), 0) as decimal(38,2)) as total
from product_entries where activity_type = 'payment' group by activity_id, loan_id, accounting_date
