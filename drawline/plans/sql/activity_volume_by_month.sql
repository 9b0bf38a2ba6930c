select t.activity_type, cast(date_trunc('month', a.accounting_date) as date) as month,
  count(distinct a.activity_id) as activities, count(e.entry_id) as entries,
  cast(coalesce(sum(e.amount), 0) as decimal(38,2)) as amount
from activities a left join activity_types t on t.activity_type_id = a.activity_type_id
left join entries e on e.activity_id = a.activity_id
where a.accounting_date is not null group by all
