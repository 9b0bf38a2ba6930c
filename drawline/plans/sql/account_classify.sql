with flags(account_cd, account_type) as (values
  ('principal_current','AR'), ('principal_past_due','AR'), ('principal_called_due','AR'), ('interest_current','AR'),
  ('interest_past_due','AR'), ('fee_current','AR'), ('fee_past_due','AR'), ('customer_payable','AR'),
  ('interest_revenue','Revenue'), ('fee_revenue','Revenue'), ('cash','Cash'),
  ('unrecognized_interest_current','Other'), ('unrecognized_interest_past_due','Other'),
  ('unrecognized_interest_revenue','Other'))
select a.account_id, a.account, f.account_type from accounts a left join flags f on f.account_cd = a.account
