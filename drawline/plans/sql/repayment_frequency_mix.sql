with t as (select distinct * from loan_terms)
select lower(regexp_replace(repayment_frequency, '^\s+|\s+$', '', 'g')) as frequency, count(distinct loan_id) as loans,
       cast(sum(original_credit_limit) as decimal(38,2)) as total_limit
from t group by 1
