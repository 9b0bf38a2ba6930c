-- Financial-ledger entries on revolving lines. Account codes are looked up in a map; an entry counts only if both of
-- its accounts, its activity's type and its loan are known.
codes as (select map(list(account_id), list(account)) as code_of from accounts),
booked as (
  select loan_id, account_id, product_id, activity_id, activity_type, accounting_date, effective_date
  from loans, activities natural join activity_types
  where source_id = loan_id and product_id = 6
),
product_entries as (
  select booked.*, entry_id, amount, code_of[debit_account_id] as dcd, code_of[credit_account_id] as ccd
  from codes, booked natural join entries natural join entry_types
  where ledger_id = any (select ledger_id from ledgers where ledger = 'financial')
    and dcd is not null and ccd is not null
)
