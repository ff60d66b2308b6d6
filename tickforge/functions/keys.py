"""Row keys of the silver and gold tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a null part of a surrogate key; keeps keys compatible with
# tables built by the dbt_utils generate_surrogate_key macro.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_key(*cols) -> Column:
    """Parts joined with no separator; null if any part is null."""
    return F.concat(*[_col(c) for c in cols])


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', nulls written as a placeholder."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
