"""Streaming jobs that process registry change requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplegate.functions.names import to_utc_wall_time
from samplegate.operators.requests import Requests
from samplegate.plans.registry import Registry
from samplegate.runtime.runs import record_or_verify_inputs
from samplegate.sinks.store import VersionedStore, Version
from samplegate.streaming.job import (
    COMPACT_EVERY,
    UpsertTable,
    VersionedStreamJob,
    StreamJob,
)


class RegistryChanges(StreamJob):
    """Applies incoming requests to a stored registry.

    The registry tracks which requests it has processed, so replaying a micro-batch is idempotent
    and does not conflict with the entries it already wrote.
    """

    def __init__(self, registry: Registry, studies: DataFrame, out: str):
        super().__init__(studies.sparkSession, out)
        self.registry = registry
        self.studies = studies

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        should_compact = len(self.registry.store.since_last("entries")) >= COMPACT_EVERY
        self.registry.apply(
            Requests.from_log(batch), self.studies, rewrite=should_compact
        )

    def has_output(self) -> bool:
        return any(
            "verdicts" in version for version in self.registry.store.newest_first()
        )

    def result(self) -> DataFrame:
        return self.registry.verdicts().select(
            "request_id", "request_kind", "verdict", "n_changed"
        )

    def backfill(self, log: DataFrame, n_slices: int) -> DataFrame:
        """Replay a stored ``log`` through the stream in time slices, oldest first, and return the result.

        The file source reads files in arrival order, regardless of event time, so each slice is exposed only
        after the previous one is processed. The slices are written once, atomically, and the checkpoint tracks
        which have been read, so an interrupted backfill resumes when called again. Calling it with a different
        log raises ``ChangedInputError``.
        """
        slice_store = VersionedStore(self.spark, f"{self.out}/slices")
        record_or_verify_inputs(slice_store.root, [log], n_slices)
        path = (
            slice_store.latest() or _write_log_slices(log, n_slices, slice_store)
        ).path("requests")
        for n_visible in range(1, n_slices + 1):
            visible = ",".join(map(str, range(n_visible)))
            result = self.catch_up(
                self.spark.readStream.schema(log.schema).parquet(
                    f"{path}/slice={{{visible}}}/*"
                )
            )
        return result


def _write_log_slices(log: DataFrame, n_slices: int, store: VersionedStore) -> Version:
    micros = F.unix_micros("requested_at")
    probabilities = [i / n_slices for i in range(1, n_slices)]
    boundaries = log.select(micros.alias("micros")).approxQuantile(
        "micros", probabilities, 0.01
    )
    slice_id = sum(
        ((micros > boundary).eqNullSafe(True).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    with store.new_version() as version:
        version.save("requests", log.withColumn("slice", slice_id), ["slice"])
    return version


class RequestActivityJob(VersionedStreamJob):
    """Counts requests and IDs per UTC day, study and request kind. Late requests update their day's counts."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(spark, out)
        self.days = UpsertTable(
            self.store, "days", ["request_day", "study", "request_kind"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        request_studies = stream.selectExpr(
            "requested_at",
            "request_kind",
            """CASE request_kind
                WHEN 'add' THEN entries.study
                WHEN 'remove' THEN transform(sample_ids, sample_id -> study)
            END AS studies""",
        )
        # Streaming aggregations do not support distinct counts, so emit one extra row per request and distinct study.
        exploded = request_studies.select(
            to_utc_wall_time("requested_at").cast("date").alias("request_day"),
            "request_kind",
            F.size("studies").alias("n_named"),
            F.posexplode(F.concat("studies", F.array_distinct("studies"))).alias(
                "place", "study"
            ),
        )
        return exploded.groupBy(*self.days.keys).agg(
            F.expr("count_if(place >= n_named) AS n_requests"),
            F.expr("count_if(place < n_named) AS n_ids"),
        )

    def store_batch(self, batch: DataFrame, version: Version) -> None:
        self.days.upsert(version, batch)

    def result(self) -> DataFrame:
        return self.days.read()
