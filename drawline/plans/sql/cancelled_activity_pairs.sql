select a.activity_id, b.activity_id as cancelled_activity_id, a.source_id as loan_id, b.source_id as cancelled_loan_id,
       a.source_id = b.source_id as same_loan, cast(a.accounting_date - b.accounting_date as int) as lag_days
from activities a join activities b on b.activity_id = a.cancels_activity_id
