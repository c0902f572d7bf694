"""Readers for the raw layer.

``Tables`` binds a folder of one-Parquet-file-per-table inputs and reads
each table with its declared schema.  The other readers cover the file
formats and the database source of the raw layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martlake.session import configure
from martlake.sources.schemas import DDL, schema


#: CSV as ``write_files`` writes it: NULL apart from empty text, spaces kept, microseconds.
CSV_FORMAT = {"header": True, "escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}
TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: How text in CSV spells line breaks and the backslash itself, so that each row
#: stays on one line and large files can be split.  The backslash is replaced last.
CSV_ESCAPES = {"\n": "\\n", "\r": "\\r", "\\": "\\b"}


class Tables:
    """Raw tables under ``base_dir`` (``<base_dir>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = configure(spark)
        self.base_dir = base_dir.rstrip("/")
        self._memo: dict = {}

    def memo(self, key, build):
        """The same DataFrame object for the same derived input within one
        job, so identical subplans can share their shuffle output."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def keep(self, key, df: DataFrame) -> None:
        """Use ``df``, say a stored copy, wherever this job derives ``key`` from now on."""
        self._memo[key] = df

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def __call__(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in DDL:
            reader = reader.schema(schema(name))
        return reader.parquet(self.path(name))


def read_parquet(spark: SparkSession, path: str, declared: StructType | None = None) -> DataFrame:
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, declared: StructType | None = None, infer: bool = False) -> DataFrame:
    """Header CSV typed by a declared schema; inference only on request."""
    reader = spark.read.option("header", True)
    if declared is not None:
        reader = reader.schema(declared)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, declared: StructType | None = None) -> DataFrame:
    """JSON documents: a top-level array becomes rows, an object one record."""
    reader = spark.read.option("multiLine", True)
    if declared is not None:
        reader = reader.schema(declared)
    return reader.json(path)


def read_json_logs(spark: SparkSession, path: str, declared: StructType, raw_column: str = "raw") -> DataFrame:
    """JSON lines read with a declared schema.  A line that does not parse is
    kept: its columns are NULL and its text lands in ``raw_column``."""
    full = StructType(list(declared.fields) + [StructField(raw_column, StringType())])
    return (
        spark.read.schema(full)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", raw_column)
        .json(path)
    )


def read_prefix(spark: SparkSession, uri: str, fmt: str = "parquet", declared: StructType | None = None) -> DataFrame:
    """Every object of format ``fmt``, by its ending, under a storage prefix (any
    scheme Hadoop can read), with the object path in ``source_file``.

    CSV and JSON lines are read as ``write_files`` writes them, and a value that
    does not fit its declared type stops the read instead of becoming NULL."""
    reader = spark.read.format(fmt).options(recursiveFileLookup=True, pathGlobFilter=f"*.{fmt}*")
    if declared is not None:
        reader = reader.schema(declared)
    if fmt != "parquet":
        reader = reader.options(mode="FAILFAST", **TIMESTAMPS)
    if fmt == "csv":
        reader = reader.options(enforceSchema=False, **CSV_FORMAT)
    df = reader.load(uri).withColumn("source_file", F.col("_metadata.file_path"))
    if fmt != "csv":
        return df
    texts = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType) and f.name != "source_file":
            texts[f.name] = F.col(f.name)
            for plain, escape in CSV_ESCAPES.items():
                texts[f.name] = F.replace(texts[f.name], F.lit(escape), F.lit(plain))
    return df.withColumns(texts)


def read_database(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """A table or query from an operational database over JDBC.  With a
    numeric ``partition_column`` the read is split into ``num_partitions``
    parallel range queries; without bounds they are fetched first with one
    small aggregate query."""
    is_query = table_or_query.strip().lower().startswith("select")
    source = f"({table_or_query}) AS q" if is_query else table_or_query
    opts = dict(properties or {})
    opts.update({"url": url, "dbtable": source})
    if partition_column:
        if lower_bound is None or upper_bound is None:
            bounds = (
                spark.read.format("jdbc")
                .options(**{**opts, "dbtable": f"(SELECT MIN({partition_column}) AS lo, "
                            f"MAX({partition_column}) AS hi FROM {source}) AS b"})
                .load()
                .first()
            )
            lower_bound, upper_bound = int(bounds["LO"] if "LO" in bounds else bounds[0] or 0), int(
                bounds["HI"] if "HI" in bounds else bounds[1] or 0
            )
        opts.update(
            {
                "partitionColumn": partition_column,
                "lowerBound": str(lower_bound),
                "upperBound": str(max(upper_bound, lower_bound + 1)),
                "numPartitions": str(num_partitions),
            }
        )
    return spark.read.format("jdbc").options(**opts).load()
