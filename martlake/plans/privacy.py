"""Masking jobs over the customer table and the scored-customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import masking
from martlake.sources.readers import Tables

MASKED_COLUMNS = ["customer_id", "first_name", "last_name", "email", "phone", "address", "birth_date", "credit_card",
                  "ssn", "annual_income", "profile_date", "target_sales"]


def detect_sensitive_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return masking.detect(Tables(spark, base_dir)("customer_profiles"))


def redact_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    df = Tables(spark, base_dir)("customer_profiles")
    return df.select("customer_id", masking.redact(F.col("ssn")).alias("ssn"),
                     masking.redact(F.col("credit_card")).alias("credit_card"),
                     masking.redact(F.col("annual_income"), numeric=True).alias("annual_income"))


def tokenize_customer_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    ids = t("customer_profiles").select("customer_id", F.lit(True).alias("matched"))
    s = t("model_scores").select("score_id", "customer_id")
    return s.join(ids, "customer_id", "left").select(
        "score_id", masking.tokenize(F.col("customer_id")).alias("customer_token"),
        F.coalesce("matched", F.lit(False)).alias("matched"))


def mask_profiles(spark: SparkSession, base_dir: str, seed: str = "mask-seed") -> tuple[DataFrame, DataFrame]:
    df = Tables(spark, base_dir)("customer_profiles").select(*MASKED_COLUMNS)
    return masking.mask_dataset(df, seed=seed)


def mask_customer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Masked copy of the customer table; ``mask_profiles`` also returns the
    audit of masked columns, strategies and counts."""
    return mask_profiles(spark, base_dir)[0]


def inject_defects(spark: SparkSession, base_dir: str, seed: str = "defects") -> DataFrame:
    """A deliberately damaged copy of the customer table for testing checks."""
    from martlake.operators.defects import inject

    return inject(Tables(spark, base_dir)("customer_profiles"), seed=seed)
