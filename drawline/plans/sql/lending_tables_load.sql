with repeated as (
  select 'loan_terms' as t, count(*) as n, (select count(*) from (select distinct * from loan_terms)) as once from loan_terms
  union all select 'installments', count(*), (select count(*) from (select distinct * from installments)) from installments
),
broken as (
  select 'draw_requests' as t, count(*) as bad from draw_requests where loan_id not in (select loan_id from loans)
  union all select 'installments', count(*) from (select distinct * from installments) where loan_id not in (select loan_id from loans)
  union all select 'activities', count(*) from activities
    where source_id not in (select loan_id from loans) or activity_type_id not in (select activity_type_id from activity_types)
  union all select 'entries', count(*) from entries
    where activity_id not in (select activity_id from activities) or entry_type_id not in (select entry_type_id from entry_types)
      or ledger_id not in (select ledger_id from ledgers)
),
counts as (
  select 'loans' as table_name, count(*) as rows_read from loans union all select 'loan_terms', count(*) from loan_terms
  union all select 'draw_requests', count(*) from draw_requests union all select 'installments', count(*) from installments
  union all select 'activities', count(*) from activities union all select 'entries', count(*) from entries
  union all select 'activity_types', count(*) from activity_types union all select 'entry_types', count(*) from entry_types
  union all select 'accounts', count(*) from accounts union all select 'ledgers', count(*) from ledgers
)
select table_name, rows_read, coalesce(n - once, 0) as repeats_dropped, coalesce(bad, 0) as rows_quarantined,
  rows_read - coalesce(n - once, 0) - coalesce(bad, 0) as rows_kept
from counts left join repeated on repeated.t = table_name left join broken on broken.t = table_name
