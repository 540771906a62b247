"""Schema-independent DataFrame operators used by the analyses."""

from tablewise.operators.measures import (above_average, category_ratio, exact_sum,
                                          never_but_some, pivot_counts, priced,
                                          share_of_total)
from tablewise.operators.ranking import (extremes, first_row, group_modes,
                                         nearest_to_anchor, rank_where, repeat_rows,
                                         top_ranks)
from tablewise.operators.sets import compare_periods, item_pairs, present_in_all, spread

__all__ = ["above_average", "category_ratio", "compare_periods", "exact_sum",
           "extremes", "first_row", "group_modes", "item_pairs", "nearest_to_anchor",
           "never_but_some", "pivot_counts", "present_in_all", "priced", "rank_where",
           "repeat_rows", "share_of_total", "spread", "top_ranks"]
