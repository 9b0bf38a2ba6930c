with c as (select a.source_id as loan_id, count(*) as entries
  from entries e join activities a on a.activity_id = e.activity_id group by a.source_id)
select cast(row_number() over (order by entries desc, loan_id asc) as int) as rank, loan_id, entries
from c order by entries desc, loan_id asc limit 10
