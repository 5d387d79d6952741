"""Generic DataFrame operators used by the lending plans."""

from lendlake.operators.dedup import dedup_by_key, dedup_exact
from lendlake.operators.integrity import count_orphans, flag_orphans, keep_with_parent, orphans_of
from lendlake.operators.segments import histogram, segmented_sums, sums_with_total

__all__ = [
    "count_orphans",
    "dedup_by_key",
    "dedup_exact",
    "flag_orphans",
    "histogram",
    "keep_with_parent",
    "orphans_of",
    "segmented_sums",
    "sums_with_total",
]
