"""Column expressions shared by the operators."""

from tripmart.functions.measures import exact_mean, exact_sum
from tripmart.functions.periods import file_month_start, month_start

__all__ = ["exact_mean", "exact_sum", "file_month_start", "month_start"]
