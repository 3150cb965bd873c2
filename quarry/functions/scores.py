"""Expressions over model scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

# Right-closed claim score bands used by the score distribution report.
DEFAULT_BREAKS = (0.0, 0.03, 0.04, 0.05, 0.06, 1.0)


def _fmt(x: float) -> str:
    return ("%g" % x)


def band_labels(breaks: Sequence[float] = DEFAULT_BREAKS) -> list[str]:
    """Labels ``(lo,hi]`` of consecutive breaks, as R's ``cut`` prints them."""
    return [f"({_fmt(lo)},{_fmt(hi)}]" for lo, hi in zip(breaks[:-1], breaks[1:])]


def score_band(score, breaks: Sequence[float] = DEFAULT_BREAKS) -> Column:
    """Label of the right-closed band ``(lo, hi]`` holding ``score``; NULL when
    the score is NULL or outside every band (exactly the lowest break
    included)."""
    s = F.col(score) if isinstance(score, str) else score
    expr = None
    for (lo, hi), label in zip(zip(breaks[:-1], breaks[1:]), band_labels(breaks)):
        cond = (s > F.lit(lo)) & (s <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def positive_probability(probability, index: int = 1) -> Column:
    """Element ``index`` of an ML probability vector (label 1 by default)."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return vector_to_array(p).getItem(index)
