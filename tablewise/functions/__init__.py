"""Column expressions: fiscal calendar, exact rounding, parsing and rewards."""

from tablewise.functions.columns import (FISCAL_START_MONTH, MEDALS, exact_decimal,
                                         fiscal_quarter, fiscal_year_bounds,
                                         fiscal_year_of, is_medal, month_start,
                                         percent_change, percent_of, reward_points,
                                         rounded_double, whole_number)

__all__ = ["FISCAL_START_MONTH", "MEDALS", "exact_decimal", "fiscal_quarter",
           "fiscal_year_bounds", "fiscal_year_of", "is_medal", "month_start",
           "percent_change", "percent_of", "reward_points", "rounded_double",
           "whole_number"]
