"""Sources and exactly-once sinks for the streaming jobs.

Aggregations in ``update`` mode feed an :class:`UpsertTable`.  Append sinks use Spark's file sink,
whose commit log makes them exactly-once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fundflow.sources.schemas import SCHEMAS


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a source table as a stream of its Parquet files, with the declared schema.

    ``<root>/<name>`` may be a folder of files (new files are picked up as they
    land) or a single ``<name>.parquet`` file.
    """
    root = root.rstrip("/")
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for candidate in (f"{root}/{name}", f"{root}/{name}.parquet"):
        try:
            files = spark.read.parquet(candidate).inputFiles()
        except AnalysisException:  # no such path: try the other spelling
            continue
        is_single_file = len(files) == 1 and files[0].rstrip("/").endswith(candidate.rsplit("/", 1)[-1])
        if is_single_file:
            return reader.option("pathGlobFilter", candidate.rsplit("/", 1)[-1]).parquet(root)
        return reader.parquet(candidate)
    raise FileNotFoundError(f"no table {name} under {root}")


def _read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class UpsertTable:
    """A table kept current by a stream: for each key, the values of the latest micro-batch that changed it.

    A micro-batch holds the new values of the keys it changed.  It is written to
    ``<path>/epoch=<batch id>`` with overwrite, so a batch replayed after a failure rewrites the same
    folder.  After every ``batches_per_base`` batches the current rows are written to
    ``<path>_base/upto=<batch id>`` and listed in ``<path>_bases`` once complete.  Readers take the
    latest listed base and the batches after it, however long the stream has run.  Older folders are
    no longer read and may be deleted.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: str, batches_per_base: int = 100):
        self.path, self.keys, self.schema, self.batches_per_base = path, list(keys), StructType.fromDDL(schema), batches_per_base

    def upsert(self, batch: DataFrame, epoch_id: int) -> None:
        """Write one micro-batch; a ``foreachBatch`` function."""
        batch.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}")
        spark = batch.sparkSession
        if (epoch_id + 1) % self.batches_per_base == 0 and self._last_base(spark) < epoch_id:
            self._latest(spark).write.mode("overwrite").parquet(f"{self.path}_base/upto={epoch_id}")
            spark.range(epoch_id, epoch_id + 1).write.mode("append").parquet(f"{self.path}_bases")

    def _last_base(self, spark: SparkSession) -> int:
        listed = _read_if_there(spark, f"{self.path}_bases")
        last = listed.agg(F.max("id")).first()[0] if listed is not None else None
        return -1 if last is None else last

    def _latest(self, spark: SparkSession) -> DataFrame | None:
        """The current rows with the ``epoch`` that wrote them; None before the first batch."""
        rows, last = _read_if_there(spark, self.path), self._last_base(spark)
        if rows is not None:
            rows = rows.where(F.col("epoch") > last)
        if last >= 0:
            base = spark.read.parquet(f"{self.path}_base/upto={last}")
            rows = base if rows is None else rows.unionByName(base)
        if rows is None:
            return None
        values = [c for c in self.schema.names if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max(F.struct("epoch", *values)).alias("r"))
        return latest.select(*self.keys, "r.*")

    def rows(self, spark: SparkSession) -> DataFrame:
        """The current rows, with the columns of the schema."""
        latest = self._latest(spark)
        return spark.createDataFrame([], self.schema) if latest is None else latest.select(*self.schema.names)


def run_stream(writer: DataStreamWriter, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Start the stream from ``checkpoint``.

    Without ``interval``: process everything available now, wait for it and
    stop (a rerun with the same checkpoint resumes).  With ``interval`` (for
    example ``"1 minute"``): keep running in the background with a micro-batch
    every interval; the returned query can be stopped at any time.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if interval:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
