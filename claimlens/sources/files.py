"""Loading delivered claim files (CSV with a header row) into the raw table.

A Structured Streaming query over the landing folder discovers new files and
records them in its checkpoint, so a restarted load never takes a file twice.
Each micro-batch reads its files with columns bound by header *name*: files
are grouped by their header line and each group is read with a schema in that
file order, then selected by name. A file lacking a required column is
rejected and listed in the rejected-files table; the others are loaded. Every
business field stays text, with the feed's null tokens made null.

The batch's rows go to the raw table in a folder of their own, keyed by the
micro-batch id, so a replayed batch replaces its own rows.
"""

from __future__ import annotations

import logging
import os
import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from claimlens.functions import null_tokens_to_null
from claimlens.sources.tables import CLAIM_COLUMNS, RAW_CLAIM_SCHEMA

log = logging.getLogger("claimlens")

BATCH_COLUMN = "ingest_batch"
REQUIRED_COLUMNS = CLAIM_COLUMNS
# Files of one micro-batch; the others follow in the next ones.
MAX_FILES = 1000
TYPED_COLUMNS = {"claim_id": "bigint", "line_no": "int", "received_at": "timestamp"}
# Layout of Spark's binaryFile source; only the path column is ever read.
BINARY_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)
FILE_OPTIONS = {"header": "true", "escape": '"', "mode": "PERMISSIVE"}
SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?")


def file_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names in the header row of one delivered file."""
    return tuple(spark.read.options(**FILE_OPTIONS, multiLine=True).csv(path).columns)


def file_layouts(spark: SparkSession, paths: list[str]) -> dict[str, tuple[tuple[str, ...], bool]]:
    """Header of each file, and whether its records may hold line breaks.

    One pass over all files finds their first lines and looks for lines with an
    odd number of quotes, as only those begin or end a value with a line break.
    Files without any can be split at line ends. Each different first line is
    then parsed once. First lines that are blank or go on are parsed file by file.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
        "value",
        (quotes % 2 == 1).alias("open"),
    )
    starts = {
        SCHEME.sub("", unquote(row["path"])): (row["first"], row["breaks"])
        for row in lines.groupBy("path").agg(F.min_by("value", "place").alias("first"), F.max("open").alias("breaks")).collect()
    }
    headers: dict[str, tuple[str, ...]] = {}
    layouts = {}
    for path in paths:
        first, breaks = starts.get(SCHEME.sub("", path), ("", True))
        key = path if not first.strip() or first.count('"') % 2 else f"\n{first}"
        if key not in headers:
            headers[key] = file_header(spark, path)
        layouts[path] = headers[key], breaks
    return layouts


def read_claim_files(spark: SparkSession, paths: list[str]) -> tuple[DataFrame | None, list]:
    """Rows of ``paths`` bound by header name, and the rejected files.

    Returns (rows, rejected) where rejected lists (path, missing columns).
    """
    groups: dict[tuple[tuple[str, ...], bool], list[str]] = defaultdict(list)
    for path, layout in file_layouts(spark, paths).items():
        groups[layout].append(path)
    frames, rejected = [], []
    for (header, breaks), members in groups.items():
        missing = [c for c in REQUIRED_COLUMNS if c not in header]
        if missing:
            rejected.extend((p, ",".join(missing)) for p in members)
            continue
        schema = StructType([StructField(c, StringType()) for c in header])
        df = spark.read.options(**FILE_OPTIONS, multiLine=breaks).schema(schema).csv(members)
        extra = [c for c in header if c not in REQUIRED_COLUMNS]
        typed = [
            (F.col(c).try_cast(TYPED_COLUMNS[c]) if c in TYPED_COLUMNS
             else null_tokens_to_null(F.col(c))).alias(c)
            for c in REQUIRED_COLUMNS
        ]
        frames.append(df.select(*typed, *[null_tokens_to_null(F.col(c)).alias(c) for c in extra]))
    if not frames:
        return None, rejected
    rows = frames[0]
    for frame in frames[1:]:
        rows = rows.unionByName(frame, allowMissingColumns=True)
    return rows, rejected


def load_batch(
    spark: SparkSession, paths: list[str], batch_id: int, raw_dir: str, rejected_dir: str
) -> None:
    """Append one batch of files to the raw table, idempotently per batch id."""
    rows, rejected = read_claim_files(spark, paths)
    if rejected:
        log.warning("rejected %d claim files lacking required columns", len(rejected))
        (
            spark.createDataFrame(rejected, "path string, missing string")
            .withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(rejected_dir)
        )
    if rows is None:
        return
    (
        rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(raw_dir)
    )


def ingest_claim_files(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    max_files_per_trigger: int = MAX_FILES,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Load the claim files that have landed; return the raw claims table.

    ``out_dir`` holds ``raw_claims``, ``rejected_files`` and the checkpoint;
    rerunning with the same ``out_dir`` loads only files not loaded before.
    """
    from claimlens.streaming.feed import run_until_drained

    raw_dir = os.path.join(out_dir, "raw_claims")
    rejected_dir = os.path.join(out_dir, "rejected_files")
    checkpoint = os.path.join(out_dir, "_checkpoints", "ingest")
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
    )
    files = reader.load(landing_dir).select("path")

    def load(batch: DataFrame, batch_id: int) -> None:
        # File names only: a micro-batch lists at most maxFilesPerTrigger files.
        paths = sorted(r.path for r in batch.collect())
        if paths:
            load_batch(spark, paths, batch_id, raw_dir, rejected_dir)

    def starter(trigger):
        return (
            files.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(load)
            .trigger(**trigger)
            .start()
        )

    run_until_drained(starter, stop_after_batches)
    return read_raw_table(spark, raw_dir)


def read_raw_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw claims table written by :func:`ingest_claim_files`.

    Extra columns of any batch are kept; they are null in batches without them.
    The table is empty while no file has been accepted.
    """
    try:
        df = spark.read.option("mergeSchema", "true").parquet(raw_dir)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], RAW_CLAIM_SCHEMA)
    extra = [c for c in df.columns if c not in CLAIM_COLUMNS and c != BATCH_COLUMN]
    return df.select(
        *[F.col(f.name).cast(f.dataType) for f in RAW_CLAIM_SCHEMA.fields], *extra
    )
