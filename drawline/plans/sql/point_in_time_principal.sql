with {product_entries},
d as (
  select loan_id, accounting_date,
         case when dcd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end
         - case when ccd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end as delta
  from product_entries
)
select loan_id, cast(coalesce(sum(delta) filter (where accounting_date < date '2023-07-01'), 0) as decimal(38,2)) as principal
from d group by loan_id
