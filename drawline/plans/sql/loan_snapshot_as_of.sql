with {product_entries},
d as (
  select loan_id, accounting_date,
         case when dcd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end
         - case when ccd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end as delta
  from product_entries
),
i as (select distinct * from installments)
select l.loan_id,
  cast(coalesce((select sum(delta) from d where d.loan_id = l.loan_id and d.accounting_date < date '2025-01-01'), 0) as decimal(38,2)) as principal,
  (select count(*) from draw_requests r where r.loan_id = l.loan_id and r.pending = false and r.funding_date < date '2025-01-01') as funded_draws,
  (select max(accounting_date) from activities a where a.source_id = l.loan_id and a.accounting_date < date '2025-01-01') as last_posting,
  (select i.current_default from i where i.loan_id = l.loan_id and i.installment_due_date < date '2025-01-01'
     order by i.installment_due_date desc, i.installment_id desc limit 1) as in_default
from loans l
