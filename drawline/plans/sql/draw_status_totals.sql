select loan_id,
  count(*) filter (where pending = false) as funded_count,
  cast(coalesce(sum(amount) filter (where pending = false), 0) as decimal(38,2)) as funded_amount,
  count(*) filter (where pending = true) as pending_count,
  cast(coalesce(sum(amount) filter (where pending = true), 0) as decimal(38,2)) as pending_amount,
  count(*) filter (where pending is null) as unknown_count,
  cast(coalesce(sum(amount) filter (where pending is null), 0) as decimal(38,2)) as unknown_amount
from draw_requests group by loan_id
