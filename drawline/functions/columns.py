"""Column expressions shared by the lending results.

All are built from pyspark.sql.functions, so they stay in the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from drawline.sources.tables import TOTAL

# The fixed account class map: account code -> class. Exact match; case and spaces matter.
ACCOUNT_CLASSES: dict[str, str] = {
    "principal_current": "AR",
    "principal_past_due": "AR",
    "principal_called_due": "AR",
    "interest_current": "AR",
    "interest_past_due": "AR",
    "fee_current": "AR",
    "fee_past_due": "AR",
    "customer_payable": "AR",
    "interest_revenue": "Revenue",
    "fee_revenue": "Revenue",
    "cash": "Cash",
    "unrecognized_interest_current": "Other",
    "unrecognized_interest_past_due": "Other",
    "unrecognized_interest_revenue": "Other",
}

# Balances count accounts of class AR whose code contains this text (case-sensitive).
PRINCIPAL_MARKER = "principal"


def account_class(code: Column) -> Column:
    """The class of an account code from ACCOUNT_CLASSES, NULL when unmapped."""
    mapping = F.create_map(*[F.lit(x) for pair in ACCOUNT_CLASSES.items() for x in pair])
    return F.element_at(mapping, code)


def is_principal_code(code: Column) -> Column:
    """True for principal accounts (class AR and code containing 'principal'); never NULL."""
    return F.coalesce((account_class(code) == F.lit("AR")) & code.contains(PRINCIPAL_MARKER), F.lit(False))


def principal_codes() -> list[str]:
    """The account codes that is_principal_code accepts."""
    return [c for c, k in ACCOUNT_CLASSES.items() if k == "AR" and PRINCIPAL_MARKER in c]


def signed_principal_delta(debit_principal: Column, credit_principal: Column, amount: Column) -> Column:
    """+amount when only the debit side is principal, -amount when only the credit side is, else 0.

    Two independent 0/1 flags are subtracted, so a move between two principal accounts nets to zero. A NULL amount
    counts as 0.
    """
    sign = debit_principal.cast("int") - credit_principal.cast("int")
    return (F.coalesce(amount, F.lit(0)).cast(TOTAL) * sign).cast(TOTAL)


def date_diff(later: Column, earlier: Column) -> Column:
    """Signed whole days between two dates; NULL if either is NULL."""
    return F.datediff(later, earlier)


def month_offset(date: Column, months: Column | int) -> Column:
    """date plus a number of calendar months, clamped to the end of a shorter month (Jan 31 + 1 = Feb 28).

    Always add the full offset to the anchor date: stepping one month at a time drifts (Jan 31 -> Feb 28 -> Mar 28).
    """
    return F.add_months(date, months if isinstance(months, Column) else F.lit(months))


def observed_as_of(cutoff: Column, as_of: str | None = None) -> Column:
    """True when the cutoff is strictly before as_of (today when as_of is None)."""
    limit = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return cutoff < limit


def month_start(date: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date, "month")


def next_month_start(date: Column) -> Column:
    """First month start strictly after the date: the first month-start cutoff that counts a booking on it."""
    return F.add_months(F.trunc(date, "month"), 1)


def normalized_frequency(freq: Column) -> Column:
    """Repayment frequency trimmed of surrounding white space and lower-cased; NULL stays NULL."""
    return F.lower(F.regexp_replace(freq, r"^\s+|\s+$", ""))


def zero_if_null_total(c: Column) -> Column:
    """A money total as decimal(38,2), 0.00 when NULL."""
    return F.coalesce(c.cast(TOTAL), F.lit(0).cast(TOTAL))
