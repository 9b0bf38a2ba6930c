with {product_entries},
d as (
  select loan_id, accounting_date,
         case when dcd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end
         - case when ccd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end as delta
  from product_entries
), lt as (select distinct t.loan_id, t.original_credit_limit, t.repayment_frequency from loan_terms t
       where t.loan_id in (select loan_id from loans) and t.loan_id in (select loan_id from product_entries)),
p as (select r.draw_request_id, r.loan_id, r.amount, lt.original_credit_limit as credit_limit,
        cast((select coalesce(sum(delta), 0) from d where d.loan_id = r.loan_id and d.accounting_date < r.funding_date) as decimal(38,2)) as principal_before
      from draw_requests r join lt on lt.loan_id = r.loan_id
      where r.pending = false and r.funding_date is not null and r.amount is not null and lt.original_credit_limit is not null)
select draw_request_id, loan_id, principal_before, amount, credit_limit,
       cast(principal_before + amount - credit_limit as decimal(38,2)) as excess
from p where principal_before + amount > credit_limit
