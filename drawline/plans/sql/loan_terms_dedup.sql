select loan_id, any_value(original_credit_limit) as original_credit_limit,
       any_value(repayment_frequency) as repayment_frequency, count(*) as copies
from loan_terms group by loan_id
