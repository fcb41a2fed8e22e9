"""Market constants and session-level settings shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Exchange clock: UTC+07:00 with no daylight saving.
EXCHANGE_UTC_OFFSET_SECONDS = 7 * 3600
EXCHANGE_UTC_OFFSET = "+07:00"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Change-capture topics are "<prefix>.<schema>.<table>".
TOPIC_PREFIX = "stock"
TOPIC_SCHEMA = "public"
CAPTURED_TABLES = ("matching_trans", "ohlcvt_history", "price_board")
TRADE_TOPIC = f"{TOPIC_PREFIX}.{TOPIC_SCHEMA}.matching_trans"

# Literal values the loaders compare against.
DELISTED = "DELISTED"
INDEX_VN100 = "VN100"
EXCHANGE_HSX = "HSX"

# Change operations: c insert, r snapshot read, u update, d delete.
UPSERT_OPS = ("c", "r", "u")
ALL_OPS = ("c", "r", "u", "d")

# Default vendor page size for one trade request.
DEFAULT_PAGE_SIZE = 100

# Micro-batch admission cap for the landing stream.
MAX_RECORDS_PER_TRIGGER = 100_000


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder, since
    there the local disk is the only storage every task sees.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor shares"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """A path with its scheme: without one it is on Spark's default file system, which other code has to be told."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(hadoop_path).toString()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared scratch root for one run of a job."""
    return f"{scratch_root(spark)}/tickflow/{name}-{uuid.uuid4().hex[:12]}"
