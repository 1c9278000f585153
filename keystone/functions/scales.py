"""Chart scales and binning as column expressions (exact integer arithmetic where possible)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_width_bin(value: Column, lo: Column, hi: Column, n: int = 9) -> Column:
    """Bin 0..n-1 of equal width over [lo, hi]; the maximum and a constant range land in n-1.

    Integer inputs give ``min(floor(n * (v - lo) / (hi - lo)), n - 1)`` exactly.
    """
    span = hi - lo
    binned = F.least(F.floor((F.lit(n) * (value - lo)) / span), F.lit(n - 1))
    return F.when(value.isNull(), F.lit(None)).when(span == 0, F.lit(n - 1)).otherwise(binned).cast("int")


def legend_tick(lo: Column, hi: Column, i: Column, steps: int = 8) -> Column:
    """``floor(lo + i * (hi - lo) / steps + 0.5)`` computed exactly for integers."""
    return F.floor((F.lit(steps) * lo + i * (hi - lo) + F.lit(steps // 2)) / F.lit(steps)).cast("long")


def threshold_class(value: Column, cuts: Sequence[float]) -> Column:
    """Number of cuts that are <= value (NULL stays NULL)."""
    expr = None
    for c in cuts:
        term = F.when(value >= F.lit(c), 1).otherwise(0)
        expr = term if expr is None else expr + term
    return F.when(value.isNull(), F.lit(None)).otherwise(expr).cast("int")


def band_label(value: Column, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the band a value falls in: ``labels[i]`` for ``cuts[i-1] <= v < cuts[i]``."""
    assert len(labels) == len(cuts) + 1
    expr = F.when(value.isNull(), F.lit(None))
    for c, label in zip(cuts, labels):
        expr = expr.when(value < F.lit(c), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def rescale(value: Column, kind: str, domain: tuple[object, object], out: tuple[float, float]) -> Column:
    """Position of ``value`` on a chart axis that maps ``domain`` to ``out``, unclamped.

    ``kind`` is ``linear``, ``sqrt`` (a negative value has minus the root of its
    opposite), ``log`` (0 counts as 1, negative values are NULL) or ``time`` (dates,
    by days).
    """
    shape = {
        "linear": lambda v: v.cast("double"),
        "sqrt": lambda v: F.signum(v.cast("double")) * F.sqrt(F.abs(v.cast("double"))),
        "log": lambda v: F.when(v == 0, 0.0).when(v > 0, F.ln(v.cast("double"))),
        "time": lambda v: F.unix_date(v.cast("date")).cast("double"),
    }[kind]
    low, high = (shape(F.lit(v)) for v in domain)
    return F.lit(float(out[0])) + (out[1] - out[0]) * (shape(value) - low) / (high - low)


def log_position(value: Column, lo: Column, hi: Column) -> Column:
    """Position of ``value`` on a log axis over [lo, hi], unclamped; NULL when undefined."""
    ok = (lo > 0) & (hi > lo) & (value >= 1)
    return F.when(ok, (F.ln(value) - F.ln(lo)) / (F.ln(hi) - F.ln(lo)))
