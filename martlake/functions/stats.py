"""Distribution tails for test statistics.

They are evaluated only on aggregated rows (one per feature, variant or
model), so Arrow-batched pandas UDFs are cheap here; the data itself never
leaves the JVM.  The Kolmogorov series is a pure Spark expression.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def _phi(x: float) -> float:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return float("nan")
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def _gammaincc(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x): power series below a + 1,
    Lentz continued fraction above."""
    if x <= 0:
        return 1.0
    lg = math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(1000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - lg))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 1000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return min(1.0, math.exp(-x + a * math.log(x) - lg) * h)


def chi2_tail(x: float, df: float) -> float:
    if x is None or df is None or np.isnan(x) or np.isnan(df) or df < 1:
        return float("nan")
    return _gammaincc(df / 2.0, x / 2.0)


@pandas_udf(DoubleType())
def _norm_cdf_udf(z: pd.Series) -> pd.Series:
    return z.astype("float64").map(_phi)


@pandas_udf(DoubleType())
def _chi2_sf_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([chi2_tail(a, b) for a, b in zip(x.astype("float64"), df.astype("float64"))])


def _nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def norm_cdf(z: Column) -> Column:
    """Standard normal distribution function Phi(z)."""
    return F.when(z.isNull(), F.lit(None).cast("double")).otherwise(_nan_to_null(_norm_cdf_udf(z.cast("double"))))


def chi2_sf(x: Column, df: Column) -> Column:
    """Upper tail of the chi-square distribution with ``df`` degrees."""
    return F.when(x.isNull() | df.isNull(), F.lit(None).cast("double")).otherwise(
        _nan_to_null(_chi2_sf_udf(x.cast("double"), df.cast("double"))))


def ks_pvalue(d: Column, n: Column, m: Column) -> Column:
    """Asymptotic two-sample Kolmogorov-Smirnov p-value:
    2 * sum_k (-1)^(k-1) exp(-2 k^2 x), x = D^2 n m / (n + m), clipped to
    [0, 1]; 1 when D = 0, NULL when a side is empty.

    The terms of that sum hardly shrink while x is small, so below 1 the equal
    form 1 - sqrt(2 pi / x) * sum_k exp(-(2k - 1)^2 pi^2 / (8 x)) is summed."""
    x = F.try_divide(n.cast("double") * m.cast("double"), (n + m).cast("double")) * d * d
    large = 2.0 * sum((-1.0) ** (k - 1) * F.exp(-2.0 * k * k * x) for k in range(1, 8))
    small = 1.0 - F.sqrt(F.try_divide(F.lit(2 * math.pi), x)) * sum(
        F.exp(F.try_divide(F.lit(-((2 * k - 1) * math.pi) ** 2 / 8), x)) for k in range(1, 8))
    p = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.when(x < 1, small).otherwise(large)))
    return F.when(d.isNull() | (n == 0) | (m == 0), F.lit(None)).when(x < 1e-3, F.lit(1.0)).otherwise(p)


def correlation(x: str, y: str) -> Column:
    """Pearson correlation over the rows that have both values; NULL when
    either of them is constant there."""
    a, b = F.when(F.col(y).isNotNull(), F.col(x)), F.when(F.col(x).isNotNull(), F.col(y))
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(a) * F.stddev_pop(b))
