"""Column expressions: account classes, signed principal deltas, calendar offsets and observation tests."""

from drawline.functions.columns import (
    ACCOUNT_CLASSES,
    account_class,
    date_diff,
    is_principal_code,
    month_offset,
    month_start,
    next_month_start,
    normalized_frequency,
    observed_as_of,
    signed_principal_delta,
)

__all__ = [
    "ACCOUNT_CLASSES",
    "account_class",
    "date_diff",
    "is_principal_code",
    "month_offset",
    "month_start",
    "next_month_start",
    "normalized_frequency",
    "observed_as_of",
    "signed_principal_delta",
]
