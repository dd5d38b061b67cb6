"""Scalar expressions for scores, labels, rounding and time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label thresholds on the compound score; both bounds are inclusive.
LABEL_THRESHOLD = 0.05


def sentiment_label(compound: Column, threshold: float = LABEL_THRESHOLD) -> Column:
    """'positive' at or above ``threshold``, 'negative' at or below its
    negative, 'neutral' in between and null for a null score."""
    return (
        F.when(compound >= threshold, F.lit("positive"))
        .when(compound <= -threshold, F.lit("negative"))
        .when(compound.isNotNull(), F.lit("neutral"))
    )


def score_units(score: Column) -> Column:
    """A stored score (4 decimals) as an exact count of ten-thousandths, so
    that sums do not depend on the order in which partitions add up."""
    return F.round(score * 10000).cast("long")


def mean_score(score: Column) -> Column:
    """Aggregate: mean of the non-null 4-decimal scores, from their exact sum
    in ten-thousandths, so the value does not depend on the order in which
    partitions add up; null when there is none."""
    return F.try_divide(F.sum(score_units(score)), F.count(score)) / F.lit(10000.0)


def rounded_mean_3(units_sum: Column, n: Column) -> Column:
    """Mean of scores given their sum in ten-thousandths and their count,
    rounded half away from zero to 3 decimals as ``decimal(10,3)``; null when
    ``n`` is 0.  Computed in integers, so ties round the same way whatever the
    summation order."""
    q = F.floor((F.abs(units_sum) * 2 + n * 10) / (n * 20))
    signed = F.signum(units_sum).cast("long") * q
    return F.when(n > 0, (signed.cast("decimal(18,0)") / F.lit(1000)).cast("decimal(10,3)"))


def month_start(ts: Column) -> Column:
    """First day of the calendar month (with its year) as a date."""
    return F.trunc(F.to_date(ts), "month")


def hour_start(ts: Column) -> Column:
    """The wall-clock timestamp truncated to the hour, independent of the
    session time zone."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )
