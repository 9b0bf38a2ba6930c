select distinct installment_id, loan_id, installment_due_date from installments
where lagged_current_default = true and current_default = false
