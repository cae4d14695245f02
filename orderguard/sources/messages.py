"""The order topic: subscribing to it, reading what landed, publishing to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderguard.schemas import MESSAGES

ORDER_TOPIC = "orders"
# Messages per micro-batch from the topic (see read_order_stream).
MAX_MESSAGES_PER_BATCH = 1_000_000
# Bytes of landed files per micro-batch; files beyond them wait for the next one.
MAX_BYTES_PER_BATCH = 16 << 30


def read_order_messages(spark: SparkSession, path: str) -> DataFrame:
    """Landed order messages as a batch: msg_offset, received_at, payload.

    Decoding JSON is the costly step, so an input that lands in fewer scan
    splits than the cluster has cores (a few large row groups) is spread
    over all cores first; a large input already has enough splits and is
    read as it is.
    """
    df = spark.read.schema(MESSAGES).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per ``msg_offset``: a message landed twice counts once.

    Copies are identical rows, so a plain ``distinct`` removes them: a hash
    aggregation with map-side pre-aggregation, keyed on whole rows (no skew).
    A stream compares each micro-batch with the offsets its output already
    holds instead (see ``streaming.consumer.unseen_messages``).
    """
    return raw.distinct()


PARTITION_SHIFT = 44  # bits of offset per partition: about 1.7e13 messages each


def topic_position(partition, offset):
    """A message's unique position in a partitioned topic.

    The partition goes into the high bits, so positions are unique across
    partitions and still grow with arrival within each one; a one-partition
    topic keeps its plain offsets.
    """
    return F.shiftleft(partition.cast("bigint"), PARTITION_SHIFT) + offset.cast("bigint")


def read_order_stream(spark: SparkSession, fmt: str = "kafka", options: dict | None = None,
                      path: str | None = None) -> DataFrame:
    """Subscribe to the order topic as a stream of msg_offset, received_at, payload.

    ``kafka`` subscribes to the ``orders`` topic from the earliest offset on the
    first start; afterwards the query's checkpoint holds the position, so a
    restart resumes without loss or repeat.  The Kafka offset becomes
    ``msg_offset`` and the broker timestamp ``received_at``.  (No Kafka
    connector is bundled with Spark; add ``spark-sql-kafka`` to the job.)
    Offsets are counted per topic partition, so ``msg_offset`` combines the
    partition with its offset (see :func:`topic_position`).

    Any file format yields the same three columns from files landed below
    ``path``.  ``path`` may name one file, which is then read from its folder
    through a name filter; files are taken oldest first.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", ORDER_TOPIC)
        opts.setdefault("startingOffsets", "earliest")
        # Bound each micro-batch, so that its order ids always fit the
        # broadcast used to look them up in the orders table.
        opts.setdefault("maxOffsetsPerTrigger", str(MAX_MESSAGES_PER_BATCH))
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            topic_position(F.col("partition"), F.col("offset")).alias("msg_offset"),
            F.col("timestamp").alias("received_at"),
            F.col("value").cast("string").alias("payload"),
        )
    if path is None:
        raise ValueError("a file stream needs a path")
    folder = path.rstrip("/")
    if _is_file(spark, folder):
        folder, name = folder.rsplit("/", 1)
        opts.setdefault("pathGlobFilter", name)
    if "maxFilesPerTrigger" not in opts:
        opts.setdefault("maxBytesPerTrigger", str(MAX_BYTES_PER_BATCH))
    reader = spark.readStream.schema(MESSAGES).options(**opts)
    return reader.format(fmt).load(folder)


def _is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names one existing file (any Hadoop file system)."""
    if any(ch in path for ch in "*?["):
        return False
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def publish_orders(messages: DataFrame, fmt: str = "kafka", options: dict | None = None,
                   path: str | None = None) -> None:
    """Publish encoded orders (``order_id``, ``value``) to the order topic.

    ``kafka`` writes with leader acknowledgement and three retries, the
    order id as the message key.  A file format appends the JSON lines below
    ``path`` instead, one ``value`` per line; nothing already there is touched.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("topic", ORDER_TOPIC)
        opts.setdefault("kafka.acks", "1")
        opts.setdefault("kafka.retries", "3")
        (messages.select(F.col("order_id").alias("key"), F.col("value"))
         .write.format("kafka").options(**opts).save())
        return
    if path is None:
        raise ValueError("a file sink needs a path")
    messages.select("value").write.mode("append").options(**opts).format(fmt).save(path)


def land_orders(messages: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append encoded orders to a topic of landed files, which :func:`read_order_stream` reads.

    Offsets go on from the largest one that has landed.  One publisher at a time.
    """
    spark = messages.sparkSession
    spark.createDataFrame([], MESSAGES).write.mode("ignore").format(fmt).save(path)
    last = spark.read.schema(MESSAGES).format(fmt).load(path).agg(F.coalesce(F.max("msg_offset"), F.lit(-1))).first()[0]
    (messages.select((F.monotonically_increasing_id() + F.lit(last + 1)).alias("msg_offset"), F.current_timestamp().alias("received_at"),
                     F.col("value").alias("payload"))
     .write.mode("append").format(fmt).options(**(options or {})).save(path))
