select 'draw_requests.loan_id' as relationship, count(loan_id) as child_rows, count(*) filter (where loan_id is not null and loan_id not in (select loan_id from loans)) as missing from draw_requests
union all select 'installments.loan_id', count(loan_id), count(*) filter (where loan_id is not null and loan_id not in (select loan_id from loans)) from installments
union all select 'activities.source_id', count(source_id), count(*) filter (where source_id is not null and source_id not in (select loan_id from loans)) from activities
union all select 'activities.activity_type_id', count(activity_type_id), count(*) filter (where activity_type_id is not null and activity_type_id not in (select activity_type_id from activity_types)) from activities
union all select 'activities.cancels_activity_id', count(cancels_activity_id), count(*) filter (where cancels_activity_id is not null and cancels_activity_id not in (select activity_id from activities)) from activities
union all select 'entries.activity_id', count(activity_id), count(*) filter (where activity_id is not null and activity_id not in (select activity_id from activities)) from entries
union all select 'entries.entry_type_id', count(entry_type_id), count(*) filter (where entry_type_id is not null and entry_type_id not in (select entry_type_id from entry_types)) from entries
union all select 'entries.ledger_id', count(ledger_id), count(*) filter (where ledger_id is not null and ledger_id not in (select ledger_id from ledgers)) from entries
union all select 'entry_types.debit_account_id', count(debit_account_id), count(*) filter (where debit_account_id is not null and debit_account_id not in (select account_id from accounts)) from entry_types
union all select 'entry_types.credit_account_id', count(credit_account_id), count(*) filter (where credit_account_id is not null and credit_account_id not in (select account_id from accounts)) from entry_types
