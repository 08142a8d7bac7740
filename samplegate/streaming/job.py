"""Shared building blocks for streaming jobs: exactly-once output and incrementally updated tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from samplegate.operators.frames import lookup
from samplegate.runtime.scratch import dropping_intermediates, new_scratch_path
from samplegate.sinks.store import VersionedStore, Version, read_together

# Maximum number of micro-batches that write only deltas before a full snapshot is written.
COMPACT_EVERY = 16


class StreamJob(ABC):
    """A streaming job that writes its checkpoint and output under ``out`` and resumes from there on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query on ``stream``. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.handle_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.out}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the current result."""
        self.start(stream, availableNow=True).awaitTermination()
        if not self.has_output():
            # No data has arrived yet. Process an empty batch with ID -1 to initialize the output tables.
            self.handle_batch(
                self.spark.createDataFrame([], self.prepare(stream).schema), -1
            )
        return self.result()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run on the streaming DataFrame, before ``foreachBatch``.

        Only projections and filters applied here can be pushed down to the source.
        """
        return stream

    @abstractmethod
    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Spark may replay the last one after a restart."""

    @abstractmethod
    def has_output(self) -> bool:
        """Return whether any micro-batch has been processed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result over all data processed so far."""


class VersionedStreamJob(StreamJob):
    """A job that commits each micro-batch's tables as one store version, numbered by batch ID."""

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(spark, out)
        self.store = VersionedStore(spark, f"{out}/batches")

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        if (latest := self.store.latest()) and latest.number >= batch_id:
            # The output is already committed, but stateful operators commit only when their rows are consumed.
            batch.write.format("noop").mode("append").save()
            return
        with dropping_intermediates(), self.store.new_version(batch_id) as version:
            self.store_batch(batch, version)

    def has_output(self) -> bool:
        return self.store.latest() is not None

    def appended(self, name: str) -> DataFrame:
        """Return all rows written to table ``name`` across micro-batches."""
        return read_together(self.store.versions(), name)

    @abstractmethod
    def store_batch(self, batch: DataFrame, version: Version) -> None:
        """Write one micro-batch's tables into ``version``."""


class UpsertTable:
    """A merge-on-read table with one row per ``keys``, updated by writing only the changed rows.

    Reads return the latest row for each key. Periodic full snapshots bound the number of deltas to merge.
    """

    def __init__(self, store: VersionedStore, name: str, keys: Sequence[str]):
        self.store = store
        self.name = name
        self.keys = keys
        self._changes = f"{name}_changes"

    def read(self) -> DataFrame:
        return self._merged(self.store.since_last(self.name)).drop("_batch_no")

    def upsert(self, version: Version, updates: DataFrame) -> DataFrame:
        """Write ``updates`` to the open ``version`` as the new state of their keys, and return them."""
        changes = version.save(
            self._changes,
            updates.withColumn("_batch_no", F.lit(version.number).cast("bigint")),
        )
        versions = [*self.store.since_last(self.name), version]
        if len(versions) > COMPACT_EVERY:
            version.save(self.name, self._merged(versions))
        return changes.drop("_batch_no")

    def accumulate(
        self,
        version: Version,
        increments: DataFrame,
        *aggs: Column,
        touching: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate ``increments`` with the existing rows for their keys using ``aggs``, and upsert the result.

        If ``touching`` names a subset of the keys, the result includes all rows matching an increment on that subset.
        """
        if self.store.latest():
            affected_keys = increments.select(*touching or self.keys).distinct()
            existing = lookup(
                self.read(),
                affected_keys,
                affected_keys.columns,
                "left_semi",
                match_nulls=True,
            )
            increments = increments.unionByName(existing)
        return self.upsert(version, increments.groupBy(*self.keys).agg(*aggs))

    def _merged(self, versions: list[Version]) -> DataFrame:
        df = read_together(versions, self._changes)
        if self.name in versions[0]:
            df = df.unionByName(versions[0][self.name])
        elif len(versions) == 1:
            return df
        latest = F.max_by(F.struct(*df.columns), "_batch_no").alias("latest")
        return df.groupBy(*self.keys).agg(latest).select("latest.*")


class CompactingTable:
    """An append-only table whose rows can become stale.

    ``filter_current`` drops the stale rows. Periodic compaction writes the remaining rows to a snapshot, after
    which earlier versions are no longer read, so stale rows do not accumulate in the table.
    """

    def __init__(
        self,
        store: VersionedStore,
        name: str,
        filter_current: Callable[[DataFrame], DataFrame],
    ):
        self.store = store
        self.name = name
        self.current = filter_current
        self._kept = f"kept_{name}"

    def read(self) -> DataFrame:
        return self.current(self.stored())

    def stored(self) -> DataFrame:
        """Return the rows of the last snapshot and all rows appended since."""
        versions = self.store.since_last(self._kept)
        appended = read_together(versions, self.name)
        return (
            appended.unionByName(versions[0][self._kept])
            if self._kept in versions[0]
            else appended
        )

    def prune_if_due(self, version: Version) -> None:
        """If compaction is due, write the current rows of all earlier versions to the open ``version``."""
        if len(self.store.since_last(self._kept)) >= COMPACT_EVERY:
            version.save(self._kept, self.read())


class BucketedLookupTable:
    """A large static table, materialized once into hash buckets so that a micro-batch reads only those it needs.

    Rows with the same ``bucket_key`` value, such as a study, are stored in the same bucket.
    """

    def __init__(self, table: DataFrame, bucket_key: Column, n_buckets: int = 16):
        self._shelf = F.pmod(F.xxhash64(bucket_key), F.lit(n_buckets))
        bucketed = table.withColumn("shelf", self._shelf)
        path = new_scratch_path(table.sparkSession, "shelves")
        bucketed.hint("rebalance", "shelf").write.partitionBy("shelf").parquet(path)
        self._table = table.sparkSession.read.schema(bucketed.schema).parquet(path)

    def concerning(self, df: DataFrame) -> DataFrame:
        """Read the buckets for the ``bucket_key`` values in ``df``. The result may also contain other keys."""
        bucket_ids = [
            bucket_id for (bucket_id,) in df.select(self._shelf).distinct().collect()
        ]
        return self._table.where(F.col("shelf").isin(bucket_ids)).drop("shelf")
