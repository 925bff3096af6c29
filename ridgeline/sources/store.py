"""Stored tables on plain Parquet: partition replacement and run logs.

Parquet has no MERGE, so upserts are written as new versions and partition
rewrites use dynamic partition overwrite, which replaces only the partitions
present in the written data.  So that a partition can lose all its rows, each
rewritten one gets a row of NULLs, which :func:`read_partitions` leaves out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its success marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str], rewritten: DataFrame | None = None) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    ``rewritten`` names all partitions that this write stands for.  Those without
    rows in ``df`` lose their earlier ones too; read such a table with
    :func:`read_partitions`.
    """
    if rewritten is not None:
        df = df.unionByName(rewritten.select(*partition_cols).distinct(), allowMissingColumns=True)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_partitions(spark: SparkSession, path: str, schema: StructType, partition_cols: list[str]) -> DataFrame:
    """The rows of a table written by :func:`replace_partitions`."""
    values = [c for c in schema.fieldNames() if c not in partition_cols]
    return spark.read.schema(schema).parquet(path).dropna("all", subset=values).select(*schema.fieldNames())


def read_changes(spark: SparkSession, path: str, schema: StructType, keys: list[str], until=None) -> DataFrame:
    """A table stored as the changes of each run, in partitions by ``run_date``: per key the row of its last run up to ``until``."""
    stored = read_partitions(spark, path, StructType([*schema.fields, StructField("run_date", DateType())]), ["run_date"])
    if until is not None:
        stored = stored.filter(F.col("run_date") <= F.lit(until).cast("date"))
    row = F.max_by(F.struct(*schema.fieldNames()), "run_date").alias("row")
    return stored.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(row).select("row.*")


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a stored Parquet table, or an empty frame of ``schema`` if it does not exist yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


class RunLog:
    """Append-only log of completed runs, one Parquet file per completed run key.

    A run is recorded only after all its outputs are written, so a stop in the
    middle of a run leaves it unrecorded and the next start redoes it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def completed(self) -> list:
        if not path_exists(self.spark, self.path):
            return []
        rows = self.spark.read.parquet(self.path).select("run_key").distinct().collect()
        return sorted(r.run_key for r in rows)

    def record(self, *run_keys) -> None:
        frame = self.spark.createDataFrame([(key,) for key in run_keys], "run_key date")
        frame.withColumn("recorded_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.path)


def null_safe_anti_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``left`` with no row of ``right`` equal in ``cols``, NULL matching NULL."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left_anti")
