"""Reading the operational database, in parallel and with times as written.

The source is named by a format and options, like any Spark source.  Tables read over JDBC
are split into ranges of whole days with about equally many rows, which the database counts
itself; files are split by Spark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from orderguard.schemas import TABLES
from orderguard.sources.tables import read_table, table_path

#: Rows that one task reads from the database, about; a day is never split.
ROWS_PER_SPLIT = 1_000_000


def range_predicates(days: Iterable[tuple[dt.date | None, int]], column: str = "created_date",
                     rows_per_split: int = ROWS_PER_SPLIT) -> list[str]:
    """WHERE clauses that cover every row exactly once, from a table's rows per day.

    Each clause is a half-open range of whole days with about ``rows_per_split`` rows.  The
    first and last range are open, so rows that arrive after the count are read too.  A
    clause of its own takes the rows without a time.
    """
    starts, held = [], 0
    for day, n in sorted((day, n) for day, n in days if day is not None):
        if held and held + n > rows_per_split:
            starts.append(day)
            held = 0
        held += n
    edges = [f"TIMESTAMP '{day.isoformat()} 00:00:00'" for day in starts]
    if not edges:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(edges, edges[1:])]
    return [f"{column} < {edges[0]}", *between, f"{column} >= {edges[-1]}", f"{column} IS NULL"]


def day_predicates(first_day: str, last_day: str, column: str = "created_date",
                   days_per_split: int = 1) -> list[str]:
    """WHERE clauses that split a table on a creation time, one per range.

    Ranges are half-open ``[d, d + n)`` in the column's own clock; one extra
    clause before ``first_day``, one from ``last_day + 1`` on and one for null
    times make the splits cover every row exactly once.
    """
    start = dt.date.fromisoformat(first_day)
    end = dt.date.fromisoformat(last_day)
    preds = [f"{column} < TIMESTAMP '{start.isoformat()} 00:00:00'"]
    d = start
    while d <= end:
        nxt = min(d + dt.timedelta(days=days_per_split), end + dt.timedelta(days=1))
        preds.append(
            f"{column} >= TIMESTAMP '{d.isoformat()} 00:00:00' AND "
            f"{column} < TIMESTAMP '{nxt.isoformat()} 00:00:00'"
        )
        d = nxt
    preds.append(f"{column} >= TIMESTAMP '{(end + dt.timedelta(days=1)).isoformat()} 00:00:00'")
    preds.append(f"{column} IS NULL")
    return preds


class OperationalSource:
    """The operational tables, named by a Spark format and its options.

    For files, option ``path`` names the folder that holds them.  For ``jdbc`` the options
    are those of Spark's JDBC source (``url``, ``user``, ``driver`` and so on).
    """

    def __init__(self, spark: SparkSession, fmt: str, options: dict[str, str]):
        self.spark, self.fmt, self.options = spark, fmt, dict(options)

    def read(self, table: str) -> DataFrame:
        """All rows of a table, such as ``shop_orders``, in its declared types."""
        if self.fmt == "jdbc":
            # Times have no zone; read as timestamps they would move by the session's offset.
            properties = {"preferTimestampNTZ": "true", **{k: v for k, v in self.options.items() if k != "url"}}
            found = self.spark.read.jdbc(self.options["url"], table, predicates=range_predicates(self._rows_per_day(table)), properties=properties)
            wanted = self.spark.createDataFrame([], TABLES[table]).schema
            return found.select(*[found[f.name].cast(f.dataType).alias(f.name) for f in wanted])
        options = {k: v for k, v in self.options.items() if k != "path"}
        return self.spark.read.format(self.fmt).options(**options).schema(TABLES[table]).load(table_path(self.options["path"], table))

    def _rows_per_day(self, table: str) -> list[tuple[dt.date | None, int]]:
        """Counted by the database: one row per day comes back."""
        counts = f"(SELECT CAST(created_date AS DATE) AS created_day, COUNT(*) AS n_rows FROM {table} GROUP BY CAST(created_date AS DATE)) per_day"
        rows = self.spark.read.format("jdbc").options(**self.options).option("dbtable", counts).load().toDF("created_day", "n_rows")
        return [(r.created_day, int(r.n_rows)) for r in rows.collect()]


def read_operational(spark: SparkSession, table: str, *, root: str | None = None,
                     jdbc_url: str | None = None, properties: dict | None = None,
                     predicates: list[str] | None = None) -> DataFrame:
    """Read an operational table, from JDBC or from a Parquet snapshot.

    Over JDBC each predicate becomes one partition read by its own task.  The
    creation time is a timestamp without zone, which ``partitionColumn``
    cannot split on, so explicit day predicates (see :func:`day_predicates`)
    are used instead; without any, :class:`OperationalSource` finds ranges.
    A Parquet snapshot is split by the scan itself.
    """
    if jdbc_url is not None:
        props = dict(properties or {})
        if predicates:
            return spark.read.jdbc(jdbc_url, table, predicates=predicates, properties=props)
        return OperationalSource(spark, "jdbc", {"url": jdbc_url, **props}).read(table)
    if root is None:
        raise ValueError("either root or jdbc_url is required")
    return read_table(spark, root, table)
