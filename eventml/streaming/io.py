"""Streaming reads and exactly-once writes.

Sources: an export folder (or one file of it) read as a stream of Parquet
files, always with a declared schema.

Sink: ``foreachBatch`` writing each micro-batch under ``batch_id=<n>``. A
batch that is retried after a failure overwrites its own folder, so output is
never doubled; the checkpoint makes a restart continue after the last
committed batch. ``dedupe_key`` additionally drops rows whose key is already
in an earlier batch (repeats that arrive in different files or batches); the
check reads only the earlier batches' partitions for the dates in the batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """A table's Parquet files as a stream (``<name>.parquet`` file or ``<name>`` folder of files)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    single = f"{data_dir.rstrip('/')}/{name}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(single)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return reader.parquet(f"{data_dir.rstrip('/')}/{name}")
    if files.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(single)


def exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def batch_writer(dest: str, partition_by: list[str] | None = None, dedupe_key: str | None = None,
                 transform: Callable[[DataFrame], DataFrame] | None = None,
                 side_outputs: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
    """A ``foreachBatch`` function writing each micro-batch once under ``dest/batch_id=<n>``."""
    partition_by = partition_by or []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for out, fn in (side_outputs or {}).items():
            fn(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        rows, held = transform(batch) if transform else batch, None
        if dedupe_key:
            rows = rows.dropDuplicates([dedupe_key])
            rows = held = rows.persist()  # read for its partitions and then written
            if exists(spark, dest):
                earlier = spark.read.parquet(dest).where(F.col("batch_id") != batch_id)
                if partition_by:
                    # only the partitions this batch touches are read back
                    keys = [tuple(r) for r in rows.select(*partition_by).distinct().collect()]
                    if keys:
                        cond = None
                        for k in keys:
                            c = None
                            for name, v in zip(partition_by, k):
                                term = F.col(name).eqNullSafe(F.lit(v))
                                c = term if c is None else c & term
                            cond = c if cond is None else cond | c
                        earlier = earlier.where(cond)
                rows = rows.join(earlier.select(dedupe_key).distinct(), dedupe_key, "left_anti")
        writer = rows.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{dest}/batch_id={batch_id}")
        if held is not None:
            held.unpersist()
    return write


def run_until_caught_up(query_builder, checkpoint: str, name: str | None = None):
    """Start a stream that processes everything available, then stops (``availableNow``)."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        q = q.queryName(name)
    handle = q.start()
    handle.awaitTermination()
    return handle


def read_output(spark: SparkSession, dest: str, schema: T.StructType | None = None) -> DataFrame:
    """Everything a sink has committed (empty with ``schema`` when nothing arrived)."""
    if not exists(spark, dest):
        if schema is None:
            raise FileNotFoundError(dest)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(dest)
