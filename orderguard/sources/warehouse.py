"""The day-partitioned warehouse: cleaning, typing and per-day overwrites.

Every table is Parquet partitioned by ``created_day`` (the UTC date of
``created_date``).  A load replaces exactly the days present in what it
writes (dynamic partition overwrite), so rerunning a day is harmless and an
empty extract leaves the old partition in place.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderguard.functions.numbers import clean_integer
from orderguard.functions.times import day_bounds, to_utc_instant
from orderguard.schemas import WAREHOUSE

TIME_COLUMNS = ("created_date", "valid_until", "registered_date")
NUMERIC_COLUMNS = ("amount", "price", "quantity", "discount_value")
PARTITION = "created_day"


def day_slice(df: DataFrame, day: str, column: str = "created_date") -> DataFrame:
    """Rows whose wall-clock time falls on ``day``; null times never do.

    Written as a range on the raw column so the bounds reach the Parquet scan
    (and a JDBC source) as pushed filters.
    """
    start, end = day_bounds(day)
    return df.where((F.col(column) >= start) & (F.col(column) < end))


def normalize_timestamps(df: DataFrame) -> DataFrame:
    """Time columns as UTC instants: naive values are UTC, zoned converted.

    Applies to ``created_date``, ``valid_until`` and ``registered_date`` where
    present; text that is not a time becomes null.  Dates become 00:00 UTC.
    """
    out = df
    for name in TIME_COLUMNS:
        if name not in df.columns:
            continue
        dtype = df.schema[name].dataType
        col = F.col(name)
        if isinstance(dtype, T.StringType):
            conv = to_utc_instant(col)
        else:
            conv = col.cast("timestamp")  # ntz and date: wall clock read as UTC
        out = out.withColumn(name, conv)
    return out


def clean_integers(df: DataFrame) -> DataFrame:
    """Numeric columns as bigint: junk and null become 0, fractions truncate."""
    out = df
    for name in NUMERIC_COLUMNS:
        if name in df.columns:
            whole = isinstance(df.schema[name].dataType, T.IntegralType)
            cleaned = F.coalesce(F.col(name).cast("bigint"), F.lit(0)) if whole else clean_integer(F.col(name))
            out = out.withColumn(name, cleaned)
    return out


def conform_types(df: DataFrame) -> DataFrame:
    """Every column as timestamp, 64-bit integer, double or, failing those, text."""
    cols = []
    for f in df.schema.fields:
        dt = f.dataType
        if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
            target = "timestamp"
        elif isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            target = "bigint"
        elif isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
            target = "double"
        elif isinstance(dt, T.DateType):
            target = "date" if f.name == PARTITION else "string"
        else:
            target = "string"
        cols.append(F.col(f.name).cast(target).alias(f.name))
    return df.select(*cols)


def clean_for_warehouse(extract: DataFrame) -> DataFrame:
    """The load's transform: times to UTC, integers cleaned, types conformed,
    and the ``created_day`` partition column added."""
    out = conform_types(clean_integers(normalize_timestamps(extract)))
    return out.withColumn(PARTITION, F.to_date(F.col("created_date")))


def warehouse_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def read_warehouse(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All partitions of a warehouse table (filter ``created_day`` to prune)."""
    return spark.read.schema(WAREHOUSE[table]).parquet(warehouse_path(root, table))


def create_partitioned(cleaned: DataFrame, target: str) -> None:
    """Create a day-partitioned table with the extract's schema, if absent."""
    empty = cleaned.sparkSession.createDataFrame([], cleaned.schema)
    empty.write.mode("ignore").partitionBy(PARTITION).parquet(target)


def write_days(cleaned: DataFrame, target: str) -> None:
    """Replace every day present in ``cleaned``; other days stay untouched.

    The first write creates the table; an empty frame deletes nothing.  Rows are
    brought together by day first, large days over several tasks, so that a day
    has a few files however many tasks read the source.
    """
    (cleaned.hint("rebalance", PARTITION).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION)
     .parquet(target))


def overwrite_day(extract: DataFrame, target: str, day: str) -> int:
    """Replace exactly one day of a warehouse table with a cleaned extract.

    Rows of other days are filtered out first, because a dynamic overwrite
    replaces every day it sees.  Returns the number of rows written; an empty
    extract writes none and leaves the day as it was.
    """
    cleaned = clean_for_warehouse(day_slice(extract, day))
    return _write_counted(cleaned, target)


def _write_counted(cleaned: DataFrame, target: str) -> int:
    """Write a day's cleaned extract and return its row count.

    The extract is persisted so that counting and writing read the source
    once; an empty extract is not written at all, leaving the day as it was.
    """
    create_partitioned(cleaned, target)
    staged = cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = staged.count()
        if rows:
            write_days(staged, target)
    finally:
        staged.unpersist()
    return rows


def load_table_day(spark: SparkSession, source: DataFrame, warehouse_root: str,
                   table: str, day: str) -> int:
    """One table's daily load: extract the day, clean, overwrite its partition."""
    return overwrite_day(source, warehouse_path(warehouse_root, table), day)


def backfill(source: DataFrame, target: str) -> None:
    """Load every day at once: all dated rows, one partition per day.

    Equivalent to one daily load per day (in any order, any number of
    times), but one job: rows without a date never load.
    """
    cleaned = clean_for_warehouse(source.where(F.col("created_date").isNotNull()))
    create_partitioned(cleaned, target)
    write_days(cleaned, target)
