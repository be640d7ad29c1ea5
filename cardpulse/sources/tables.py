"""Table outputs and the shared work folder.

Jobs that write tables (cleaned events, decisions, learned policy, stream
sinks) put them under the cluster's shared checkpoint folder, read from the
session setting ``spark.checkpoint.dir``. Writes overwrite the job's own
output table, so a rerun over the same input gives the same table instead of
appending twice. A written table is read back and returned: that cuts lineage,
so a lost executor costs a re-read, not a recomputation of the whole job.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def dataset_key(path: str) -> str:
    """A short, stable folder name for one input folder."""
    norm = os.path.normpath(path)
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm) or "data"
    return f"{base}-{digest}"


def output_path(spark: SparkSession, data_dir: str, table: str) -> str:
    return f"{shared_work_dir(spark)}/cardpulse/{dataset_key(data_dir)}/{table}"


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back.

    For rows that a plan uses more than once and that must be the same each
    time. No later run writes to the folder, so results over it stay readable.
    """
    spark = df.sparkSession
    path = f"{shared_work_dir(spark)}/cardpulse/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing an earlier run's output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(
    spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write a table and return it as read back from storage."""
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


# Columns of a file fingerprint, in order.
FINGERPRINT_COLUMNS = ["files", "bytes", "latest_change", "checksum"]


def file_fingerprint(spark: SparkSession, path: str) -> tuple:
    """Identity of the files under ``path``: count, bytes, latest change, checksum.

    The listing reads file metadata only (the binary-file source skips the
    content column when it is not selected) and is aggregated on the
    executors, so one small row reaches the driver however many files there
    are. The checksum is an XOR of per-file hashes of path, size and
    modification time, so it does not depend on listing order.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    row = files.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
        F.max("modificationTime").cast("long").alias("latest_change"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("checksum"),
    ).first()
    return tuple(row[c] for c in FINGERPRINT_COLUMNS)


def write_marker(spark: SparkSession, path: str, version: int, fingerprint: tuple | None) -> None:
    """Record which input (and rules version) a table was built from.

    ``None`` writes an invalid marker, used before a table is rewritten so an
    interrupted write is never mistaken for a finished one.
    """
    values = (version, *(fingerprint or (None,) * len(FINGERPRINT_COLUMNS)), fingerprint is not None)
    schema = "version int, files bigint, bytes bigint, latest_change bigint, checksum bigint, complete boolean"
    spark.createDataFrame([values], schema).coalesce(1).write.mode("overwrite").parquet(path)


def marker_matches(spark: SparkSession, path: str, version: int, fingerprint: tuple) -> bool:
    """True when the marker at ``path`` records this rules version and input."""
    try:
        rows = spark.read.parquet(path).limit(2).collect()
    except AnalysisException:
        return False
    if len(rows) != 1 or not rows[0]["complete"] or rows[0]["version"] != version:
        return False
    return tuple(rows[0][c] for c in FINGERPRINT_COLUMNS) == tuple(fingerprint)
