"""Column expressions: cleaning numbers and text, probabilities, report text.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clip for log loss: the machine epsilon of a 64-bit float.
LOG_LOSS_EPS = 2.220446049250313e-16

# White space trimmed from both ends of text cells: space, tab, CR, LF.
_EDGE_WS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; everything else, infinities included, is kept."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def finite_or_null(c: str | Column) -> Column:
    """Only finite numbers survive; NaN and +/-Infinity become null."""
    c = _col(c)
    bad = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, F.lit(None).cast("double")).otherwise(c)


def is_finite(c: str | Column) -> Column:
    """True for a non-null, non-NaN, non-infinite number."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def trim_ws(c: str | Column) -> Column:
    """Trim spaces, tabs, carriage returns and newlines from both ends.

    ``trim`` only removes spaces, so a regular expression does the work.
    """
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, or null when nothing is left."""
    t = trim_ws(c)
    return F.when(F.length(t) > 0, t)


def first_argmax_position(probabilities: str | Column) -> Column:
    """1-based position of the first largest element of an array."""
    p = _col(probabilities)
    return F.array_position(p, F.array_max(p)).cast("int")


def probability_column_exprs(
    probabilities: str | Column, labels: list[int], prefix: str = "prob_class_"
) -> list[Column]:
    """One ``prob_class_<label>`` column per label, in label order."""
    p = _col(probabilities)
    return [F.element_at(p, i + 1).alias(f"{prefix}{lab}") for i, lab in enumerate(labels)]


def mean_pm_std_text(mean: str | Column, std: str | Column, digits: int = 4) -> Column:
    """'mean +/- std', each with exactly ``digits`` decimals, half away from zero."""
    fmt = f"%.{digits}f +/- %.{digits}f"
    return F.format_string(fmt, F.round(_col(mean), digits), F.round(_col(std), digits))


def clipped_neg_log(p: str | Column, eps: float = LOG_LOSS_EPS) -> Column:
    """-ln(p) with p clipped to [eps, 1 - eps]."""
    clipped = F.greatest(F.least(_col(p), F.lit(1.0 - eps)), F.lit(eps))
    return -F.log(clipped)
