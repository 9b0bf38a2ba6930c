select a.activity_id, a.source_id as loan_id, t.activity_type, a.accounting_date, a.effective_date,
       cast(a.accounting_date - a.effective_date as int) as days_late
from activities a left join activity_types t on t.activity_type_id = a.activity_type_id
where a.accounting_date > a.effective_date
