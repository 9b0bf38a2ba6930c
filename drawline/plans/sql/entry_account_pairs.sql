with flags(account_cd, account_type) as (values
  ('principal_current','AR'), ('principal_past_due','AR'), ('principal_called_due','AR'), ('interest_current','AR'),
  ('interest_past_due','AR'), ('fee_current','AR'), ('fee_past_due','AR'), ('customer_payable','AR'),
  ('interest_revenue','Revenue'), ('fee_revenue','Revenue'), ('cash','Cash'),
  ('unrecognized_interest_current','Other'), ('unrecognized_interest_past_due','Other'),
  ('unrecognized_interest_revenue','Other'))
select et.entry_type_id, da.account as debit_account_cd, ca.account as credit_account_cd,
       fd.account_type as debit_account_type, fc.account_type as credit_account_type
from entry_types et
join accounts da on da.account_id = et.debit_account_id
join accounts ca on ca.account_id = et.credit_account_id
left join flags fd on fd.account_cd = da.account
left join flags fc on fc.account_cd = ca.account
