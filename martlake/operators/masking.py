"""Masking of personal data.  Every random draw is a hash of (seed, row key,
column), so the output does not depend on partitioning, retries or the
order of rows, and re-running with the same seed repeats it exactly."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, IntegerType, LongType, ShortType, TimestampType

EMAIL = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
PHONES = [r"^\+?1?[-.\s]?\(?\d{3}\)?[-.\s]?\d{3}[-.\s]?\d{4}$", r"^\d{10}$", r"^\d{3}-\d{3}-\d{4}$"]
SSN = r"^\d{3}-\d{2}-\d{4}$"
CARD = r"^\d{4}[-\s]?\d{4}[-\s]?\d{4}[-\s]?\d{4}$"
STRATEGY = {"email": "synthetic", "name": "synthetic", "address": "synthetic", "phone": "format_preserving",
            "ssn": "format_preserving", "credit_card": "tokenize", "date": "noise", "numeric_id": "shuffle",
            "string_id": "tokenize"}
INTEGER = (IntegerType, LongType, ShortType)

# Word lists for synthetic values (invented, not drawn from any data set).
FIRST_NAMES = ["Avery", "Blake", "Casey", "Dana", "Emery", "Finley", "Gray", "Harper", "Indy", "Jordan", "Kai",
               "Logan", "Morgan", "Noel", "Oakley", "Parker", "Quinn", "Reese", "Sage", "Taylor"]
STREETS = ["Maple", "Cedar", "Birch", "Willow", "Aspen", "Juniper", "Linden", "Spruce", "Hazel", "Laurel"]
STREET_KINDS = ["St", "Ave", "Rd", "Ln", "Blvd"]


def detect(df: DataFrame, threshold: float = 0.8, id_uniqueness: float = 0.9) -> DataFrame:
    """Classify each column over all of its values in one aggregate pass;
    the first matching rule wins.  Returns (column_name, sensitive_type,
    strategy) for detected columns."""
    aggs = []
    for f in df.schema.fields:
        s = F.col(f.name).cast("string")
        aggs += [F.avg(s.rlike(EMAIL).cast("double")).alias(f"{f.name}__email"),
                 F.avg(reduce(lambda a, b: a | b, [s.rlike(p) for p in PHONES]).cast("double")).alias(f"{f.name}__phone"),
                 F.avg(s.rlike(SSN).cast("double")).alias(f"{f.name}__ssn"),
                 F.avg(s.rlike(CARD).cast("double")).alias(f"{f.name}__card")]
        if isinstance(f.dataType, INTEGER):
            aggs.append(F.try_divide(F.countDistinct(f.name), F.count(f.name)).alias(f"{f.name}__uniq"))
    a = df.agg(*aggs)
    items = []
    for f in df.schema.fields:
        low = f.name.lower()

        def share(k):
            return F.coalesce(F.col(f"{f.name}__{k}"), F.lit(0.0)) > threshold

        kind = (F.when(share("email"), "email").when(share("phone"), "phone").when(share("ssn"), "ssn")
                .when(share("card"), "credit_card"))
        if "name" in low:
            kind = kind.otherwise("name")
        elif any(w in low for w in ("address", "street", "addr", "location")):
            kind = kind.otherwise("address")
        elif isinstance(f.dataType, (DateType, TimestampType)):
            kind = kind.otherwise("date")
        elif isinstance(f.dataType, INTEGER):
            kind = kind.otherwise(F.when(F.coalesce(F.col(f"{f.name}__uniq"), F.lit(0.0)) > id_uniqueness,
                                         "numeric_id"))
        items.append(F.struct(F.lit(f.name).alias("column_name"), kind.alias("sensitive_type")))
    res = a.select(F.inline(F.array(*items))).where(F.col("sensitive_type").isNotNull())
    mapping = F.create_map(*[x for k, v in STRATEGY.items() for x in (F.lit(k), F.lit(v))])
    return res.withColumn("strategy", mapping[F.col("sensitive_type")])


def uniform(seed: str, key: Column, tag: str) -> Column:
    """A deterministic draw in (0, 1) from (seed, key, tag)."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), key)
    return (F.pmod(h, F.lit(2**31 - 1)) + 1) / float(2**31)


def normal(seed: str, key: Column, tag: str) -> Column:
    """Box-Muller standard normal from two hashed uniforms."""
    return F.sqrt(-2 * F.log(uniform(seed, key, tag + "/1"))) * F.cos(2 * 3.141592653589793 * uniform(seed, key, tag + "/2"))


def redact(c: Column, numeric: bool = False) -> Column:
    """Every character (code point) to '*', numbers to 0; NULL stays NULL."""
    if numeric:
        return F.when(c.isNotNull(), F.lit(0.0))
    return F.regexp_replace(c, r"(?s).", "*")


def tokenize(c: Column, salt: str = "", length: int = 8, prefix: str = "TOKEN_") -> Column:
    """prefix + the first ``length`` hex digits of SHA-256 of the (salted)
    text; equal inputs give equal tokens, so masked tables still join."""
    return F.when(c.isNotNull(), F.concat(F.lit(prefix), F.substring(F.sha2(F.concat(F.lit(salt), c.cast("string")),
                                                                            256), 1, length)))


def keep_format(c: Column, seed: str, key: Column) -> Column:
    """Each digit becomes a digit and each letter a letter of the same case;
    other characters stay.  Draws are per (seed, row, position)."""
    chars = F.split(c, "")

    def repl(ch, i):
        u = F.pmod(F.xxhash64(F.lit(seed), key, i), F.lit(1_000_003))
        digit = F.char(F.lit(48) + F.pmod(u, F.lit(10)))
        upper = F.char(F.lit(65) + F.pmod(u, F.lit(26)))
        lower = F.char(F.lit(97) + F.pmod(u, F.lit(26)))
        return (F.when(ch.rlike("^[0-9]$"), digit).when(ch.rlike("^[A-Z]$"), upper)
                .when(ch.rlike("^[a-z]$"), lower).otherwise(ch))

    return F.when(c.isNotNull(), F.array_join(F.transform(chars, repl), ""))


def synthetic(kind: str, c: Column, seed: str, key: Column) -> Column:
    """Fake email, name or address from hashed indexes into word lists;
    other kinds become MASKED_<n>."""
    h = F.pmod(F.xxhash64(F.lit(seed), F.lit(kind), key), F.lit(1_000_000_007))
    if kind == "email":
        v = F.concat(F.lit("user"), F.lpad(F.pmod(h, F.lit(100_000_000)).cast("string"), 8, "0"), F.lit("@example.com"))
    elif kind == "name":
        names = F.array(*[F.lit(x) for x in FIRST_NAMES])
        v = F.element_at(names, (F.pmod(h, F.lit(len(FIRST_NAMES))) + 1).cast("int"))
    elif kind == "address":
        streets = F.array(*[F.lit(x) for x in STREETS])
        kinds = F.array(*[F.lit(x) for x in STREET_KINDS])
        v = F.concat_ws(" ", (F.pmod(h, F.lit(9000)) + 100).cast("string"),
                        F.element_at(streets, (F.pmod(F.floor(h / 9000), F.lit(len(STREETS))) + 1).cast("int")),
                        F.element_at(kinds, (F.pmod(F.floor(h / 90000), F.lit(len(STREET_KINDS))) + 1).cast("int")))
    else:
        v = F.concat(F.lit("MASKED_"), F.pmod(h, F.lit(10000)).cast("string"))
    return F.when(c.isNotNull(), v)


def row_key(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col(c) for c in df.columns])


def noise_date(c: Column, seed: str, key: Column, sd_days: Column, lo: Column, hi: Column) -> Column:
    """Date moved by N(0, sd) days (at least one day), clamped to one year
    beyond the original range."""
    shift = F.round(normal(seed, key, "date") * sd_days).cast("int")
    shift = F.when(shift == 0, F.when(uniform(seed, key, "sign") < 0.5, -1).otherwise(1)).otherwise(shift)
    moved = F.date_add(c, shift)
    return F.when(c.isNotNull(), F.least(F.greatest(moved, F.add_months(lo, -12)), F.add_months(hi, 12)))


def shuffle_column(df: DataFrame, col: str, seed: str, rows_per_bucket: int = 10_000) -> DataFrame:
    """Permute the non-NULL values of ``col`` among the rows that hold one;
    NULLs stay in place.  Rows are hashed into buckets of about
    ``rows_per_bucket`` and each bucket is rotated by one position along a
    hashed order, a permutation with no fixed points inside each bucket.
    Only bucket-local windows run, never one over the whole column."""
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    base = df.withColumn("_k", key)
    n = base.where(F.col(col).isNotNull()).count()
    buckets = max(1, n // rows_per_bucket)
    base = base.withColumn("_b", F.when(F.col(col).isNotNull(), F.pmod(F.xxhash64(F.lit(seed), F.lit("b"), "_k"),
                                                                           F.lit(buckets))))
    w = Window.partitionBy("_b").orderBy("_k")
    ranked = base.where(F.col("_b").isNotNull()).withColumns({"_r": F.row_number().over(w),
                                                              "_m": F.count(F.lit(1)).over(Window.partitionBy("_b"))})
    donors = ranked.select("_b", (F.pmod(F.col("_r"), F.col("_m")) + 1).alias("_r"), F.col(col).alias("_v"))
    moved = ranked.drop(col).join(donors, ["_b", "_r"]).withColumnRenamed("_v", col).drop("_r", "_m")
    nulls = base.where(F.col("_b").isNull())
    return moved.unionByName(nulls).select(*df.columns)


def restore_moments(original: DataFrame, masked: DataFrame, cols: list[str]) -> DataFrame:
    """Rescale masked numeric columns to the original mean and deviation,
    unless the masked deviation is 0."""
    if not cols:
        return masked
    o = original.agg(*[F.avg(c).alias(f"om_{c}") for c in cols], *[F.stddev_samp(c).alias(f"os_{c}") for c in cols])
    m = masked.agg(*[F.avg(c).alias(f"mm_{c}") for c in cols], *[F.stddev_samp(c).alias(f"ms_{c}") for c in cols])
    j = masked.crossJoin(F.broadcast(o.crossJoin(m)))
    for c in cols:
        scaled = (F.col(c) - F.col(f"mm_{c}")) / F.col(f"ms_{c}") * F.col(f"os_{c}") + F.col(f"om_{c}")
        j = j.withColumn(c, F.when(F.col(f"ms_{c}") > 0, scaled).otherwise(F.col(c)))
    return j.select(*masked.columns)


def mask_dataset(df: DataFrame, rules: dict[str, tuple[str, str]] | None = None, seed: str = "mask-seed",
                 noise_factor: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """Mask a table by rules {column: (sensitive_type, strategy)}; detected
    when no rules are given.  Returns the masked table and an audit of each
    masked column with its strategy and non-NULL row count."""
    if rules is None:
        rules = {r["column_name"]: (r["sensitive_type"], r["strategy"]) for r in detect(df).collect()}
    key = row_key(df)
    out = df.withColumn("_key", key)
    types = {f.name: f.dataType for f in df.schema.fields}
    noised_numeric = []
    for col, (kind, strategy) in rules.items():
        c = F.col(col)
        if strategy == "synthetic":
            out = out.withColumn(col, synthetic(kind, c, f"{seed}/{col}", F.col("_key")))
        elif strategy == "format_preserving":
            out = out.withColumn(col, keep_format(c.cast("string"), f"{seed}/{col}", F.col("_key")))
        elif strategy == "tokenize":
            out = out.withColumn(col, tokenize(c))
        elif strategy == "redact":
            out = out.withColumn(col, redact(c, isinstance(types[col], (DoubleType, FloatType))))
        elif strategy == "noise" and isinstance(types[col], (DateType, TimestampType)):
            st = df.agg(F.stddev_samp(F.datediff(c, F.lit("1970-01-01"))).alias("_sd"), F.min(c).alias("_lo"),
                        F.max(c).alias("_hi"))
            out = out.crossJoin(F.broadcast(st)).withColumn(
                col, noise_date(c, seed, F.col("_key"), F.coalesce(F.col("_sd"), F.lit(1.0)) * noise_factor,
                                F.col("_lo"), F.col("_hi"))).drop("_sd", "_lo", "_hi")
        elif strategy == "noise":
            st = df.agg(F.stddev_samp(c).alias("_sd"))
            out = out.crossJoin(F.broadcast(st)).withColumn(
                col, c + normal(seed, F.col("_key"), col) * F.col("_sd") * noise_factor).drop("_sd")
            noised_numeric.append(col)
    out = out.drop("_key")
    for col, (_, strategy) in rules.items():
        if strategy == "shuffle":
            out = shuffle_column(out, col, seed)
    out = restore_moments(df, out, noised_numeric).select(*df.columns)
    spark = df.sparkSession
    audit_rows = [(c, k, s) for c, (k, s) in rules.items()]
    audit = spark.createDataFrame(audit_rows, "column_name string, sensitive_type string, strategy string") \
        if audit_rows else spark.createDataFrame([], "column_name string, sensitive_type string, strategy string")
    counts = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"n_{c}") for c in rules])
    audit = audit.crossJoin(counts).select(
        "column_name", "sensitive_type", "strategy", "rows",
        F.coalesce(*[F.when(F.col("column_name") == c, F.col(f"n_{c}")) for c in rules] or [F.lit(0)])
        .alias("masked_values"))
    return out, audit


def remap_foreign_keys(child: DataFrame, col: str, parent: DataFrame, parent_col: str, seed: str = "remap") -> DataFrame:
    """Replace each non-NULL foreign key by a value drawn from the (masked)
    parent column: a hash of (seed, value) picks a position among the
    distinct parent values, so equal keys map to equal parents.  Only the
    indexed distinct parents are joined, never a cross product."""
    from pyspark.sql import Window

    vals = parent.select(F.col(parent_col).alias("_pv")).where(F.col("_pv").isNotNull()).distinct()
    n = vals.count()
    if n == 0:
        return child.withColumn(col, F.lit(None).cast(child.schema[col].dataType))
    idx = vals.withColumn("_pos", F.row_number().over(Window.orderBy(F.xxhash64(F.lit(seed), "_pv"), "_pv")) - 1)
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col(col)), F.lit(n))
    j = child.withColumn("_pos", F.when(F.col(col).isNotNull(), pick)).join(idx, "_pos", "left")
    return j.withColumn(col, F.col("_pv").cast(child.schema[col].dataType)).select(*child.columns)
