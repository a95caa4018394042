"""Aggregate expressions for forecast skill."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pair(observed: str, predicted: str) -> Column:
    return F.col(observed).isNotNull() & F.col(predicted).isNotNull()


def r2(observed: str = "observed", predicted: str = "predicted") -> Column:
    """Coefficient of determination over rows where both values are present.

    ``1 - sum((o - p)^2) / sum((o - mean o)^2)``.  When every observation is
    equal the ratio is undefined: the score is 1 for a perfect prediction and
    0 otherwise.  Null when no pair exists.
    """
    both = _pair(observed, predicted)
    o = F.when(both, F.col(observed))
    p = F.when(both, F.col(predicted))
    sse = F.sum((o - p) * (o - p))
    n = F.count(o)
    constant = F.min(o) == F.max(o)
    perfect = F.max(F.when(both, (o != p).cast("int"))) == 0
    return (F.when(n == 0, F.lit(None).cast("double"))
            .when(constant, F.when(perfect, 1.0).otherwise(0.0))
            .otherwise(1 - sse / (F.var_pop(o) * n)))


def pair_count(observed: str = "observed", predicted: str = "predicted") -> Column:
    """Rows where both values are present."""
    return F.count(F.when(_pair(observed, predicted), 1))


def rmse(observed: str = "observed", predicted: str = "predicted") -> Column:
    """Root mean squared error over rows where both values are present."""
    both = _pair(observed, predicted)
    err = F.when(both, F.col(predicted) - F.col(observed))
    return F.sqrt(F.avg(err * err))


def smape(observed: str = "observed", predicted: str = "predicted") -> Column:
    """Mean of ``200 |p - o| / (|o| + |p|)``; a 0/0 pair adds 0 but still counts."""
    both = _pair(observed, predicted)
    o, p = F.col(observed), F.col(predicted)
    term = F.coalesce(F.try_divide(200 * F.abs(p - o), F.abs(o) + F.abs(p)), F.lit(0.0))
    return F.avg(F.when(both, term))


def low_flow_counts(observed: str, predicted: str, threshold: str) -> list[Column]:
    """Sensitivity, specificity, precision and event count for flow below a threshold.

    All comparisons are strict: an observation equal to the threshold is in
    neither class; a ratio with a zero denominator is null.
    """
    o, p, t = F.col(observed), F.col(predicted), F.col(threshold)
    event = o < t
    non_event = o > t
    pred_low = p < t
    pred_high = p > t
    hits = F.count_if(event & pred_low)
    n_event = F.count_if(event)
    n_non = F.count_if(non_event)
    true_neg = F.count_if(non_event & pred_high)
    pred_events = F.count_if(pred_low & (o != t))
    return [
        F.try_divide(hits.cast("double"), n_event).alias("sensitivity"),
        F.try_divide(true_neg.cast("double"), n_non).alias("specificity"),
        F.try_divide(hits.cast("double"), pred_events).alias("precision"),
        n_event.alias("number"),
    ]
