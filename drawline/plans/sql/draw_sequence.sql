with fd as (
  select draw_request_id, loan_id, funding_date, amount,
         row_number() over (partition by loan_id order by draw_request_id) as k
  from draw_requests where pending = false
), t as (select distinct loan_id, original_credit_limit, repayment_frequency from loan_terms)
select l.loan_id, l.account_id,
  (select draw_request_id from fd where fd.loan_id = l.loan_id and k = 1) as draw1,
  (select draw_request_id from fd where fd.loan_id = l.loan_id and k = 2) as draw2,
  (select draw_request_id from fd where fd.loan_id = l.loan_id and k = 3) as draw3,
  (select draw_request_id from fd where fd.loan_id = l.loan_id and k = 4) as draw4,
  (select draw_request_id from fd where fd.loan_id = l.loan_id and k = 5) as draw5,
  (select draw_request_id from fd where fd.loan_id = l.loan_id and k = 6) as draw6,
  cast((select funding_date from fd where fd.loan_id = l.loan_id and k = 2) - (select funding_date from fd where fd.loan_id = l.loan_id and k = 1) as int) as time_between_1_2,
  cast((select funding_date from fd where fd.loan_id = l.loan_id and k = 3) - (select funding_date from fd where fd.loan_id = l.loan_id and k = 2) as int) as time_between_2_3,
  cast((select funding_date from fd where fd.loan_id = l.loan_id and k = 4) - (select funding_date from fd where fd.loan_id = l.loan_id and k = 3) as int) as time_between_3_4,
  cast((select funding_date from fd where fd.loan_id = l.loan_id and k = 5) - (select funding_date from fd where fd.loan_id = l.loan_id and k = 4) as int) as time_between_4_5,
  cast((select funding_date from fd where fd.loan_id = l.loan_id and k = 6) - (select funding_date from fd where fd.loan_id = l.loan_id and k = 5) as int) as time_between_5_6
from loans l where l.loan_id in (select loan_id from t)
