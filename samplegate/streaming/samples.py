"""Streaming jobs that validate submitted sample rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.functions.ids import extract_study_code
from samplegate.functions.labels import all_matching_labels
from samplegate.operators.families import with_family
from samplegate.operators.frames import count_rows, lookup, union_all, drop_nulls
from samplegate.operators.reconciliation import with_mismatch_cause
from samplegate.operators.rules import (
    violates_any_rule,
    violation_conditions_by_rule,
    build_row_error_rules,
)
from samplegate.operators.vocabulary import Vocabulary
from samplegate.runtime.scratch import materialize
from samplegate.sinks.store import Version
from samplegate.streaming.job import (
    UpsertTable,
    BucketedLookupTable,
    VersionedStreamJob,
)
from samplegate.template import ENTRY_COLUMNS, TRAIT_COLUMNS


class RowValidationJob(VersionedStreamJob):
    """Appends valid rows to ``accepted`` and invalid rows, with their ``broken_rules``, to ``quarantined``."""

    def __init__(self, vocabularies: DataFrame, out: str):
        super().__init__(vocabularies.sparkSession, out)
        rules = build_row_error_rules(Vocabulary(vocabularies))
        self.is_faulty = violates_any_rule(rules)
        self.broken_rules = all_matching_labels(violation_conditions_by_rule(rules))

    def store_batch(self, batch: DataFrame, version: Version) -> None:
        version.save_all(
            accepted=batch.where(~self.is_faulty),
            quarantined=batch.where(self.is_faulty).withColumn(
                "broken_rules", self.broken_rules
            ),
        )

    def result(self) -> DataFrame:
        row_key = ["submission_id", "row_no"]
        quarantined = self.appended("quarantined").selectExpr(
            *row_key, "'quarantined' AS route", "broken_rules"
        )
        return quarantined.union(
            self.appended("accepted").selectExpr(*row_key, "'accepted'", "array()")
        )


class RegistryCheckJob(VersionedStreamJob):
    """Appends rows that do not match the registry to ``unmatched``, and maintains running totals per study."""

    def __init__(self, studies: DataFrame, registry: DataFrame, out: str):
        super().__init__(registry.sparkSession, out)
        self.studies = studies
        self.registry = BucketedLookupTable(
            registry.select(*ENTRY_COLUMNS), F.col("study")
        )
        self.totals = UpsertTable(self.store, "totals", ["study"])
        self.affected = UpsertTable(self.store, "affected", ["study", "submission_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("submission_id", "row_no", *ENTRY_COLUMNS)

    def store_batch(self, batch: DataFrame, version: Version) -> None:
        # Materialize so Spark has size statistics and can broadcast a small batch instead of shuffling the registry.
        samples = materialize(with_family(batch, self.studies))
        keys = samples.selectExpr("study_family AS study", "sample_id").distinct()
        checked = with_mismatch_cause(
            samples,
            self.registry.concerning(keys).join(keys, keys.columns, "left_semi"),
        )
        unmatched = version.save(
            "unmatched", drop_nulls(checked, "cause").select(*batch.columns, "cause")
        )

        affected = unmatched.select(*self.affected.keys).distinct()
        if self.store.latest():
            affected = affected.subtract(self.affected.read())
        newly_affected = self.affected.upsert(version, affected)
        metric_dfs = {
            "n_rows": samples,
            "n_unmatched": unmatched,
            "n_submissions_affected": newly_affected,
        }
        increments = union_all(
            count_rows(df, ["study"], name) for name, df in metric_dfs.items()
        ).fillna(0)
        self.totals.accumulate(
            version, increments, *(F.sum(name).alias(name) for name in metric_dfs)
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class ParticipantConflictsJob(VersionedStreamJob):
    """Tracks streamed participants whose samples conflict with each other or with the master.

    Participant state never expires. It is stored in ``seen``, a table of distinct trait combinations, rather
    than as a set per key in operator state. Each micro-batch recomputes only the participants it contains.
    """

    def __init__(self, master: DataFrame, out: str):
        super().__init__(master.sparkSession, out)
        self.seen = UpsertTable(self.store, "seen", ["participant_id", *TRAIT_COLUMNS])
        self.conflicts = UpsertTable(
            self.store, "conflicts", ["participant_id", "column_name"]
        )
        self.master = BucketedLookupTable(
            self.prepare(master).distinct(), extract_study_code()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_nulls(stream, "participant_id").select(*self.seen.keys)

    def store_batch(self, batch: DataFrame, version: Version) -> None:
        join_key = ["participant_id"]
        incoming = batch.selectExpr("*", "1L AS n_streamed", "false AS in_master")
        master_rows = lookup(
            self.master.concerning(batch),
            incoming.select(*join_key).distinct(),
            join_key,
            "left_semi",
        )
        samples = incoming.union(master_rows.selectExpr(*self.seen.keys, "0L", "true"))
        aggs = F.expr("sum(n_streamed) AS n_streamed"), F.expr(
            "bool_or(in_master) AS in_master"
        )
        distinct_traits = self.seen.accumulate(
            version, samples, *aggs, touching=join_key
        )
        conflicts = (
            lookup(
                distinct_traits,
                count_rows(distinct_traits, join_key).where("n_rows > 1"),
                join_key,
                "left_semi",
            )
            .unpivot(
                [*join_key, "n_streamed", "in_master"],
                TRAIT_COLUMNS,
                "column_name",
                "value",
            )
            .groupBy(*self.conflicts.keys, "value")
            .agg(*aggs)
            .groupBy(*self.conflicts.keys)
            .agg(
                F.expr("count(*) AS n_values"),
                F.expr("count_if(in_master) AS n_master_values"),
                F.expr("sum(n_streamed) AS n_streamed"),
            )
            .where("n_values > 1")
        )
        self.conflicts.upsert(version, conflicts)

    def result(self) -> DataFrame:
        return self.conflicts.read()
