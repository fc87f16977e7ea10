"""Writers: exports, the run-partitioned snapshot log and the crawler's tables.

Appends of a run are idempotent: the log and the replay table are partitioned
by run and written with dynamic partition overwrite, so writing a run again
(after a failure or by mistake) replaces that run's folder and leaves every
other run as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immolens import schema as S
from immolens.functions import run_id

# Partition column of run-partitioned tables: the run's epoch milliseconds.
RUN_PARTITION = "run_id"

# Partition column of the crawler's append-only tables: one folder per write batch.
BATCH = "batch"

# How NULL is written in CSV exports, distinct from the empty string.
CSV_NULL = "\\N"

CONSOLIDATED = T.StructType(
    S.LISTING.fields
    + [T.StructField("first_seen", T.TimestampType()), T.StructField("last_seen", T.TimestampType())]
)


def export_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write JSON lines, replacing whatever the target folder held."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def read_consolidated_json(spark: SparkSession, path: str) -> DataFrame:
    return read_json(spark, path, CONSOLIDATED)


def _replace_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = [field.name for field in df.schema if isinstance(field.dataType, T.StringType)]
    return df.withColumns({name: F.regexp_replace(name, pattern, replacement) for name in texts})


def export_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write CSV with a header; ``mode="error"`` refuses an existing target.

    Values are quoted when needed and quotes are doubled, so text with commas,
    quotes and newlines survives a multi-line read. NULL is written as ``\\N``
    and the empty string as ``""``, so the two stay distinct; a text that reads
    ``\\N`` gets one more backslash. Leading and trailing spaces are kept.
    """
    df = _replace_texts(df, r"^(\\+N)\z", r"\\$1")
    out = df.repartition(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`export_csv`; a value that does not parse becomes NULL."""
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return _replace_texts(rows, r"^\\(\\+N)\z", "$1")


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """The training CSV with price, square and rooms as integers."""
    return read_csv(spark, path, S.TRAINING_SET)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Name a result as a temporary view for SQL users of the session."""
    df.createOrReplaceTempView(name)
    return df


def store_once(df: DataFrame, table: str, location: str) -> DataFrame:
    """Store ``df`` as table ``table`` at ``location`` unless the table exists; return the table.

    An existing table keeps its rows and location; nothing is written.
    """
    df.write.mode("ignore").format("parquet").option("path", location).saveAsTable(table)
    return df.sparkSession.table(table)


def run_partition(part: str = "part") -> Column:
    """A run's partition: its instant, or for a stamp that does not parse a negative number made from its text."""
    return F.coalesce(run_id(part), -F.shiftrightunsigned(F.xxhash64(part), 1) - 1)


def append_runs(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows stamped with their run (``part``) to a run-partitioned folder.

    Dynamic partition overwrite replaces exactly the runs present in ``df``; a
    restarted or repeated run therefore never doubles, and other runs stay.
    """
    (
        df.withColumn(RUN_PARTITION, run_partition())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RUN_PARTITION)
        .format(fmt)
        .save(path)
    )


def append_snapshot(listings: DataFrame, path: str, run_ts: str | None = None, runs: DataFrame | None = None) -> None:
    """Append parsed listings to the snapshot log stored by run.

    With ``run_ts`` every row is stamped with that run; otherwise rows keep their own ``part``.
    ``runs`` has the ``part`` of every run that was read, also of those without a good
    row: such a run, when it is repeated, replaces what it stored before by nothing.
    """
    spark = listings.sparkSession
    rows = listings if run_ts is None else listings.withColumn("part", F.lit(run_ts))
    rows = rows.select(*S.PAYLOAD_COLUMNS, "part")
    append_runs(rows, path)
    if run_ts is not None:
        runs = spark.range(1).select(F.lit(run_ts).alias("part"))
    if runs is not None:
        read, stored = (df.select(run_partition().alias("run")).distinct() for df in (runs, rows))
        for row in read.join(stored, "run", "left_anti").collect():
            empty_partition(rows.drop("part"), f"{path}/{RUN_PARTITION}={row.run}")


def empty_partition(rows: DataFrame, path: str) -> None:
    """Leave the partition at ``path``, if there is one, without rows; ``rows`` gives its columns."""
    if _table_exists(rows.sparkSession, path):
        rows.limit(0).write.mode("overwrite").parquet(path)


def snapshot_file_schema() -> T.StructType:
    """Schema of the run-partitioned log's files, its partition column included."""
    return T.StructType(S.LISTING_LOG.fields + [T.StructField(RUN_PARTITION, T.LongType())])


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The run-partitioned snapshot log with its declared schema."""
    return spark.read.schema(snapshot_file_schema()).parquet(path).drop(RUN_PARTITION)


def append_raw_json(raw: DataFrame, path: str) -> None:
    """Keep each run's raw listing texts, unparsed, in a run-partitioned replay table."""
    append_runs(raw.select("part", "json"), path)


def read_raw_json(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(S.LISTING_JSON.fields + [T.StructField(RUN_PARTITION, T.LongType())])
    return spark.read.schema(schema).parquet(path).drop(RUN_PARTITION)


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Each ``N`` of the ``v=N`` folders directly under ``path``, and whether its write came to its end."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return {}
    folders = [status.getPath() for status in fs.listStatus(jvm_path)]
    done = spark._jvm.org.apache.hadoop.fs.Path
    return {
        int(folder.getName()[2:]): fs.exists(done(folder, "_SUCCESS"))
        for folder in folders
        if folder.getName().startswith("v=") and folder.getName()[2:].isdigit()
    }


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The newest version under ``path`` that was written to its end; None when there is none."""
    return max((n for n, complete in versions(spark, path).items() if complete), default=None)


def table_exists(spark: SparkSession, path: str) -> bool:
    return _table_exists(spark, path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, reset: bool = False) -> DataFrame:
    """An append-only table at ``path``, created empty if missing; emptied when ``reset``.

    Creating writes an empty ``initial`` batch, which fixes the schema for readers.
    """
    if reset or not _table_exists(spark, path):
        empty = spark.createDataFrame([], schema)
        if reset:
            empty.withColumn(BATCH, F.lit("")).write.mode("overwrite").partitionBy(BATCH).parquet(path)
        # A partitioned write of no rows has no file; a plain one has a file with the schema.
        empty.write.parquet(f"{path}/{BATCH}=initial")
    return read_batches(spark, path, schema)


def write_batch(rows: DataFrame, path: str, batch: str) -> None:
    """Write ``rows`` as batch ``batch`` of an append-only table, replacing only that batch.

    A repeated or restarted run rewrites its own batch folder and cannot add
    its rows twice; rows of every other batch stay as they are.
    """
    (
        rows.withColumn(BATCH, F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.StringType())])
    return spark.read.schema(full).parquet(path).drop(BATCH)


def batch_name(run: str) -> str:
    """A run's batch, named by its stamp without the colons that a path cannot hold."""
    return f"run-{run.replace(':', '')}"


def run_date(run: str) -> Column:
    """The local date of a run stamp."""
    return F.to_date(F.lit(run[:10]))


def append_sightings(urls: DataFrame, path: str, run: str) -> None:
    """Record one ``(url, run date)`` per distinct URL of a run, once per run.

    ``run`` is the run's stamp, or just its date where there is one run a day. A
    repeated run replaces its own rows, whatever links it finds this time.
    """
    rows = urls.select("url").distinct().withColumn("date_last_seen", run_date(run))
    write_batch(rows, path, batch_name(run))
    if rows.isEmpty():
        empty_partition(rows, f"{path}/{BATCH}={batch_name(run)}")


def append_details(details: DataFrame, path: str, run: str) -> None:
    """Append one run's detail rows, every value as text, dated with the run.

    A repeated run keeps the rows it stored before and adds those of other URLs.
    """
    spark = details.sparkSession
    rows = details.withColumn("date_record", run_date(run)).select("url", "date_record", *S.DETAIL_TEXT_COLUMNS)
    batch = f"{path}/{BATCH}={batch_name(run)}"
    if not _table_exists(spark, batch):
        return write_batch(rows, path, batch_name(run))
    stored = spark.read.schema(S.DETAIL_RECORDS).parquet(batch)
    # Its own rows are read before they are replaced.
    write_batch(stored.unionByName(rows.join(stored, "url", "left_anti")).checkpoint(), path, batch_name(run))
