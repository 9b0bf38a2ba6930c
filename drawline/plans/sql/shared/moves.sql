-- The same entries with their amounts (nothing where unknown) and what they add to principal.
moves as (
  select *, coalesce(amount, 0) as amt,
    amt * ((dcd in ('principal_current', 'principal_past_due', 'principal_called_due'))::int
         - (ccd in ('principal_current', 'principal_past_due', 'principal_called_due'))::int) as delta
  from product_entries
)
