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
       where t.loan_id in (select loan_id from loans) and t.loan_id in (select loan_id from product_entries))
select lt.loan_id,
  (select fd.amount::double from fd where fd.loan_id = lt.loan_id and k = 1)
     / nullif((lt.original_credit_limit - (select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < (select funding_date from fd where fd.loan_id = lt.loan_id and k = 1)))::double, 0) as draw1_perc_of_cl_left,
  (select fd.amount::double from fd where fd.loan_id = lt.loan_id and k = 2)
     / nullif((lt.original_credit_limit - (select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < (select funding_date from fd where fd.loan_id = lt.loan_id and k = 2)))::double, 0) as draw2_perc_of_cl_left,
  (select fd.amount::double from fd where fd.loan_id = lt.loan_id and k = 3)
     / nullif((lt.original_credit_limit - (select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < (select funding_date from fd where fd.loan_id = lt.loan_id and k = 3)))::double, 0) as draw3_perc_of_cl_left,
  (select fd.amount::double from fd where fd.loan_id = lt.loan_id and k = 4)
     / nullif((lt.original_credit_limit - (select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < (select funding_date from fd where fd.loan_id = lt.loan_id and k = 4)))::double, 0) as draw4_perc_of_cl_left,
  (select fd.amount::double from fd where fd.loan_id = lt.loan_id and k = 5)
     / nullif((lt.original_credit_limit - (select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < (select funding_date from fd where fd.loan_id = lt.loan_id and k = 5)))::double, 0) as draw5_perc_of_cl_left,
  (select fd.amount::double from fd where fd.loan_id = lt.loan_id and k = 6)
     / nullif((lt.original_credit_limit - (select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < (select funding_date from fd where fd.loan_id = lt.loan_id and k = 6)))::double, 0) as draw6_perc_of_cl_left
from lt
