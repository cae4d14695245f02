"""Reading the operational tables and feeds, and append-only keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderguard.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Where a table lives below a root folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference).

    Parquet filters and column pruning reach the scan, so callers should
    select and filter on the result rather than on a collected copy.
    """
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(root, name))


BASE_TABLES = ("shop_users", "shop_products", "shop_vouchers", "shop_orders")


def create_tables(spark: SparkSession, root: str) -> list[str]:
    """Create the four operational tables, empty, unless they exist.

    A table that exists is left as it is (``mode("ignore")``), so this is
    safe to run before every load.  Returns the table paths.
    """
    paths = []
    for name in BASE_TABLES:
        path = table_path(root, name)
        spark.createDataFrame([], TABLES[name]).write.mode("ignore").parquet(path)
        paths.append(path)
    return paths


def column_names(schema: str) -> list[str]:
    return [field.strip().split()[0] for field in schema.split(",")]


class AppendOnlyTable:
    """A keyed table made of read-only base snapshots plus appended batches.

    The base is what already exists (for example the operational snapshot);
    new rows go below ``append_path``, one partition per write (``batch``), so
    rewriting a batch replaces only that batch's rows and a replayed batch is
    harmless.  A batch name must belong to one write for the table's whole life.
    Readers see the union of base and appended rows.  One writer per table is
    assumed.
    """

    def __init__(self, spark: SparkSession, schema: str, base_paths: list[str],
                 append_path: str):
        self.spark = spark
        self.schema = schema
        self.columns = column_names(schema)
        self.base_paths = list(base_paths)
        self.append_path = append_path.rstrip("/")
        empty = spark.createDataFrame([], f"{schema}, batch string")
        empty.write.mode("ignore").partitionBy("batch").parquet(self.append_path)

    def appended(self, except_batch: str | None = None) -> DataFrame:
        df = self.spark.read.schema(f"{self.schema}, batch string").parquet(self.append_path)
        if except_batch is not None:
            df = df.where(F.col("batch") != F.lit(str(except_batch)))
        return df

    def read(self, except_batch: str | None = None) -> DataFrame:
        out = self.appended(except_batch).select(*self.columns)
        if self.base_paths:
            base = self.spark.read.schema(self.schema).parquet(*self.base_paths)
            out = base.select(*self.columns).unionByName(out)
        return out

    def keys(self, key: str, except_batch: str | None = None) -> DataFrame:
        return self.read(except_batch).select(key)

    def write_batch(self, rows: DataFrame, batch: str) -> None:
        """Write (or rewrite) one batch's rows; other batches stay as they are."""
        (rows.select(*self.columns).withColumn("batch", F.lit(str(batch)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self.append_path))
