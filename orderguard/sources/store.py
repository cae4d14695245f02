"""The operational tables with their limits: creation, checked writes and a description.

A table's text lengths and its key are kept in the metadata of its columns, which Spark
stores with the data.  Writes read them from the stored table, so that whoever writes is
held to the limits that the table was created with.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderguard import config as C
from orderguard.operators.keyed import new_keys_only
from orderguard.schemas import ORDERS, PRODUCTS, USERS, VOUCHERS

#: Columns of each table; the first one is its key.
DEFINITIONS = {"users": USERS, "products": PRODUCTS, "vouchers": VOUCHERS, "orders": ORDERS}
#: Most characters of each text column.
TEXT_LIMITS = {
    "users": {"user_id": C.ID_MAX, "name": C.NAME_MAX, "email": C.NAME_MAX},
    "products": {"product_id": C.ID_MAX, "product_name": C.NAME_MAX, "category": C.CATEGORY_MAX},
    "vouchers": {"voucher_code": C.CODE_MAX, "voucher_name": C.NAME_MAX, "discount_type": C.SHORT_MAX},
    "orders": {"order_id": C.ID_MAX, "user_id": C.ID_MAX, "product_id": C.ID_MAX, "voucher_code": C.CODE_MAX,
               "country": C.COUNTRY_MAX, "status": C.SHORT_MAX},
}
REJECTED = "row_json string, reasons array<string>"


class OperationalStore:
    """The four operational tables below one folder, and the rows that they rejected."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def create(self) -> None:
        """Create each table that does not exist; one that exists keeps its rows and limits."""
        for table, columns in DEFINITIONS.items():
            plain = self.spark.createDataFrame([], columns).schema
            fields = [T.StructField(f.name, f.dataType, True, {"max_length": TEXT_LIMITS[table].get(f.name), "is_key": k == 0})
                      for k, f in enumerate(plain)]
            self.spark.createDataFrame([], T.StructType(fields)).write.mode("ignore").parquet(self.path(table))
            self.spark.createDataFrame([], REJECTED).write.mode("ignore").parquet(self.path(f"rejected_{table}"))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def insert(self, table: str, rows: DataFrame) -> None:
        """Append the rows whose key is new, and put those that break a limit aside.

        A row is rejected, with every reason, if its key is null or a text is too long.  A
        stored key keeps its row; of several new rows with one key any one is stored.
        """
        stored = self.read(table)
        key, problems = stored.columns[0], []
        for field in stored.schema:
            if field.metadata["is_key"]:
                problems.append(F.when(F.col(field.name).isNull(), f"{field.name} is null"))
            if field.metadata.get("max_length"):
                limit = int(field.metadata["max_length"])
                problems.append(F.when(F.char_length(field.name) > limit, f"{field.name} longer than {limit} characters"))
        checked = rows.select(*stored.columns).withColumn("reasons", F.array_compact(F.array(*problems)))
        (checked.where(F.size("reasons") > 0).select(F.to_json(F.struct(*stored.columns)).alias("row_json"), "reasons")
         .write.mode("append").parquet(self.path(f"rejected_{table}")))
        accepted = new_keys_only(checked.where(F.size("reasons") == 0).drop("reasons").dropDuplicates([key]), stored.select(key), key)
        typed = [F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in stored.schema]
        accepted.select(*typed).checkpoint().select(*typed).write.mode("append").parquet(self.path(table))

    def describe(self) -> DataFrame:
        """One row per table and column: position, type, limit, key, and rows with a value."""
        parts = []
        for table in DEFINITIONS:
            stored = self.read(table)
            columns = [F.struct(F.lit(f.name).alias("column_name"), F.lit(k + 1).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                F.lit(f.metadata.get("max_length")).cast("int").alias("max_length"), F.lit(f.metadata["is_key"]).alias("is_key"),
                                F.count(f.name).alias("filled")) for k, f in enumerate(stored.schema)]
            parts.append(stored.agg(F.array(*columns).alias("columns")).select(F.lit(table).alias("table_name"), F.inline("columns")))
        return reduce(DataFrame.unionByName, parts)
