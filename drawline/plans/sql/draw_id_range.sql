select loan_id, min(draw_request_id) as min_draw_id, max(draw_request_id) as max_draw_id,
       count(*) as funded_draws
from draw_requests where pending = false group by loan_id
