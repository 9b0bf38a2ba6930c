with fd as (
  select draw_request_id, loan_id, funding_date, amount,
         row_number() over (partition by loan_id order by draw_request_id) as k
  from draw_requests where pending = false
), t as (select distinct loan_id, original_credit_limit, repayment_frequency from loan_terms)
select t.loan_id, t.original_credit_limit as credit_limit,
  (select amount from fd where fd.loan_id = t.loan_id and k = 1) as draw1_amount,
  (select amount from fd where fd.loan_id = t.loan_id and k = 2) as draw2_amount,
  (select amount from fd where fd.loan_id = t.loan_id and k = 3) as draw3_amount,
  (select amount from fd where fd.loan_id = t.loan_id and k = 4) as draw4_amount,
  (select amount from fd where fd.loan_id = t.loan_id and k = 5) as draw5_amount,
  (select amount from fd where fd.loan_id = t.loan_id and k = 6) as draw6_amount
from t where t.loan_id in (select loan_id from loans)
