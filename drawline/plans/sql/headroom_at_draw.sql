with {product_entries},
d as (
  select loan_id, accounting_date,
         case when dcd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end
         - case when ccd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end as delta
  from product_entries
), fd as (
  select draw_request_id, loan_id, funding_date, amount,
         row_number() over (partition by loan_id order by draw_request_id) as k
  from draw_requests where pending = false
), lt as (select distinct t.loan_id, t.original_credit_limit, t.repayment_frequency from loan_terms t
       where t.loan_id in (select loan_id from loans) and t.loan_id in (select loan_id from product_entries)),
p as (select fd.loan_id, fd.k, fd.draw_request_id, lt.original_credit_limit,
        cast((select coalesce(sum(delta), 0) from d where d.loan_id = fd.loan_id and d.accounting_date < fd.funding_date) as decimal(38,2)) as principal_before
      from fd join lt on lt.loan_id = fd.loan_id where fd.k <= 6)
select loan_id, cast(k as int) as draw_number, draw_request_id, principal_before,
       cast(original_credit_limit - principal_before as decimal(38,2)) as headroom
from p
