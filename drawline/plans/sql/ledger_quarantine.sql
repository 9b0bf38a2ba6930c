with x as (
  select e.entry_id, e.activity_id, e.amount, a.activity_id as found, a.accounting_date, l.loan_id as loan_found,
    e.entry_type_id in (select entry_type_id from entry_types) as et_ok, e.ledger_id in (select ledger_id from ledgers) as lg_ok
  from entries e left join activities a on a.activity_id = e.activity_id left join loans l on l.loan_id = a.source_id)
select entry_id, 'unknown_activity' as reason, activity_id from x where found is null
union all select entry_id, 'unknown_entry_type', activity_id from x where not et_ok
union all select entry_id, 'unknown_ledger', activity_id from x where not lg_ok
union all select entry_id, 'unknown_loan', activity_id from x where found is not null and loan_found is null
union all select entry_id, 'null_amount', activity_id from x where amount is null
union all select entry_id, 'null_accounting_date', activity_id from x where found is not null and accounting_date is null
