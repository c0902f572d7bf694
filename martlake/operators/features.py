"""Feature engineering for customer models: a hash split, and a fitted
transformation (train medians and modes, population z-scores, alphabetical
one-hot indicators) whose parameters are small and saved as JSON."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.keys import finite
from martlake.operators.ranking import exact_quantiles

NUMERIC = ["customer_age", "annual_income", "purchase_frequency", "avg_basket_size", "days_since_last_purchase",
           "loyalty_score", "seasonal_factor"]
FLAGS = ["is_online_shopper", "has_mobile_app", "is_loyalty_member", "email_opt_in", "weekend_shopper",
         "promo_responsive"]
CATEGORICAL = ["customer_segment", "region"]


def md5_bucket(c: Column, modulus: int) -> Column:
    """First 8 hex digits of the MD5 of the value's text, as an integer, mod
    ``modulus``: a split that is stable across runs and partitionings."""
    return F.pmod(F.conv(F.substring(F.md5(c.cast("string")), 1, 8), 16, 10).cast("long"), F.lit(modulus))


def split_column(key: str = "customer_id", train_pct: int = 80) -> Column:
    return F.when(md5_bucket(F.col(key), 100) < train_pct, "train").otherwise("test")


@dataclass
class FeatureFit:
    medians: dict = field(default_factory=dict)
    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    categories: dict = field(default_factory=dict)
    numeric: list = field(default_factory=lambda: list(NUMERIC))
    flags: list = field(default_factory=lambda: list(FLAGS))
    categorical: list = field(default_factory=lambda: list(CATEGORICAL))

    def feature_names(self) -> list[str]:
        names = list(self.numeric) + list(self.flags)
        for c in self.categorical:
            names += [f"{c}={v}" for v in self.categories[c]]
        return names

    def required_columns(self) -> list[str]:
        return list(self.numeric) + list(self.flags) + list(self.categorical)

    def check(self, df: DataFrame) -> None:
        missing = [c for c in self.required_columns() if c not in df.columns]
        if missing:
            raise ValueError(f"required feature columns missing: {missing}")

    def transform(self, df: DataFrame, label: str | None = None, keep: tuple = ("customer_id",)) -> DataFrame:
        """Apply the fit: impute, scale, encode; ``features`` is an array."""
        self.check(df)
        parts = []
        for c in self.numeric:
            x = F.coalesce(finite(F.col(c).cast("double")), F.lit(self.medians[c]))
            sd = self.stds[c]
            parts.append((x - F.lit(self.means[c])) / F.lit(sd) if sd and sd > 0 else F.lit(0.0))
        parts += [F.col(c).cast("double") for c in self.flags]
        for c in self.categorical:
            v = F.coalesce(F.col(c), F.lit(self.modes[c]))
            parts += [(v == F.lit(cat)).cast("double") for cat in self.categories[c]]
        cols = [F.col(k) for k in keep if k in df.columns]
        if label:
            cols.append(F.col(label).alias("label"))
        return df.select(*cols, F.array(*parts).alias("features"))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "FeatureFit":
        return FeatureFit(**json.loads(text))

    def save(self, spark, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "fit string").coalesce(1).write.mode("overwrite").json(path)

    @staticmethod
    def load(spark, path: str) -> "FeatureFit":
        return FeatureFit.from_json(spark.read.json(path).first()["fit"])


def fit_features(train: DataFrame) -> FeatureFit:
    """Fit on training rows only: exact medians (then the scaler on the
    imputed values, population deviation), modes (smallest on a tie) and the
    sorted category values.  Only these statistics reach the driver."""
    fit = FeatureFit()
    items = F.array(*[F.struct(F.lit(c).alias("f"), finite(F.col(c).cast("double")).alias("v")) for c in NUMERIC])
    long = train.select(F.inline(items))
    med = exact_quantiles(long, ["f"], "v", [0.5]).collect()
    fit.medians = {r["f"]: r["q_0"] for r in med}
    imputed = train.select(*[F.coalesce(finite(F.col(c).cast("double")), F.lit(fit.medians.get(c))).alias(c)
                             for c in NUMERIC])
    mom = imputed.agg(*[F.avg(c).alias(f"m_{c}") for c in NUMERIC],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC]).first()
    fit.means = {c: mom[f"m_{c}"] for c in NUMERIC}
    fit.stds = {c: mom[f"s_{c}"] for c in NUMERIC}
    for c in CATEGORICAL:
        counts = train.where(F.col(c).isNotNull()).groupBy(c).count()
        rows = counts.collect()
        fit.categories[c] = sorted(r[c] for r in rows)
        fit.modes[c] = sorted(rows, key=lambda r: (-r["count"], r[c]))[0][c] if rows else None
    return fit


def split_dataset(df: DataFrame, key: str, weights=(0.8, 0.2), names=("train", "test"),
                  stratify: str | None = None) -> DataFrame:
    """Add ``split``: rows go to ``names`` in proportion to ``weights`` by a
    hash of ``key`` (stable across runs).  With ``stratify``, the hash order is
    cut at exact per-class positions, so every class is split in the same
    proportions; positions come from range-split cumulative counts."""
    from martlake.operators.ranking import value_positions

    total = float(sum(weights))
    cums, acc = [], 0.0
    for w in weights:
        acc += w / total
        cums.append(acc)
    h = F.xxhash64(F.lit("split"), F.col(key))
    d = df.withColumn("_h", h)
    if stratify is None:
        u = (F.pmod(F.col("_h"), F.lit(1_000_000)) + 0.5) / 1_000_000
        d = d.withColumn("_u", u)
    else:
        pos = value_positions(d, [stratify], "_h").select(stratify, "_h", ((F.col("before") + 0.5) / F.col("n"))
                                                          .alias("_u"))
        d = d.join(pos, [stratify, "_h"], "left")
    label = None
    for name, c in zip(names, cums):
        cond = F.col("_u") <= F.lit(c)
        label = F.when(cond, name) if label is None else label.when(cond, name)
    return d.withColumn("split", label.otherwise(names[-1])).drop("_h", "_u")
