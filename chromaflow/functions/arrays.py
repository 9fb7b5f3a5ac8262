"""Row-local statistics over the area cells of one feature.

Each feature's cells live in one sheet row, so per-feature counts, means
and medians are expressions over an array of that row's cells: no
shuffle, whatever the number of features.  The arrays are bounded by the
number of sample columns.

The builders return Spark SQL expression text.  A sheet has hundreds of
sample columns, and composing them as text lets a whole projection reach
the JVM in one call instead of one call per column object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(name: str) -> str:
    """Quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def lit(value: float) -> str:
    """A double literal."""
    return f"CAST({float(value)!r} AS DOUBLE)"


def cells(sample_ids: list[str]) -> str:
    """The row's cells for the given sample columns, as ARRAY<DOUBLE>."""
    if not sample_ids:
        return "CAST(array() AS ARRAY<DOUBLE>)"
    return "array(" + ", ".join(q(s) for s in sample_ids) + ")"


def keep(arr: str, pred: str) -> str:
    """Cells for which ``pred`` (over ``x``) is true; NULL cells never pass."""
    return f"filter({arr}, x -> {pred})"


def count_where(arr: str, pred: str) -> str:
    return f"size({keep(arr, pred)})"


def total(arr: str) -> str:
    """Sum of the non-null cells, 0.0 when there are none."""
    return f"aggregate({keep(arr, 'x IS NOT NULL')}, CAST(0 AS DOUBLE), (a, x) -> a + x)"


def mean(arr: str) -> str:
    """Mean of the non-null cells, NULL when there are none."""
    body = "CASE WHEN size(v) > 0 THEN aggregate(v, CAST(0 AS DOUBLE), (a, y) -> a + y) / size(v) END"
    return let(keep(arr, "x IS NOT NULL"), "v", body)


def let(value: str, var: str, body: str) -> str:
    """Evaluate ``value`` once and use it as ``var`` inside ``body``."""
    return f"element_at(transform(array({value}), {var} -> {body}), 1)"


def median(arr: str) -> str:
    """Median of the non-null cells (mean of the middle two for an even count)."""
    body = ("CASE WHEN size(s) = 0 THEN CAST(NULL AS DOUBLE) "
            "WHEN size(s) % 2 = 1 THEN try_element_at(s, CAST(size(s) DIV 2 + 1 AS INT)) "
            "ELSE (try_element_at(s, CAST(size(s) DIV 2 AS INT)) + try_element_at(s, CAST(size(s) DIV 2 + 1 AS INT))) / 2 END")
    return let(f"sort_array({keep(arr, 'x IS NOT NULL')})", "s", body)


def safe_ratio(num: str, den: str) -> str:
    """num / den, NULL when either part is NULL or the denominator is 0."""
    return f"CASE WHEN ({den}) <> 0 THEN ({num}) / ({den}) END"


def round_int(x: str) -> str:
    """Round half to even to an integer (BIGINT); NULL stays NULL."""
    return f"CAST(rint({x}) AS BIGINT)"


def pct(count: str, n: int) -> str:
    """count / n x 100 rounded half to even; NULL when n is 0."""
    if n == 0:
        return "CAST(NULL AS BIGINT)"
    return round_int(f"({count}) / {lit(n)} * {lit(100)}")


def expr(sql: str) -> Column:
    return F.expr(sql)
