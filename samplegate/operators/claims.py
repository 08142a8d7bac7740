"""Resolve registry requests in parallel, with the same results as processing them sequentially.

A request makes one *claim* (precondition) per id it touches: an addition requires its ``sample_id`` and
``global_sample_id`` to be free, and a removal requires its ``sample_id`` to be held. A claim depends on two
flags, evaluated as of its request's ``turn``: ``is_held`` for its id and ``is_known`` for its study. A request
is rejected if any of its claims fails; claims on a study that is not yet known are skipped.

The flags start as null. Each pass uses only joins and aggregations to fill in those that no earlier pending
request could change. The first pass resolves all independent requests, and the second any number of their
retries. The remaining requests form true dependency chains, which are partitioned into independent groups
and processed sequentially within tasks. Unless the backlog fits in one task, only claims on contested ids
are sent to those tasks, and each request's other claims are collapsed into a few summary rows.
"""

import logging
from collections import Counter, namedtuple
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.operators.components import connected_components
from samplegate.operators.frames import (
    count_rows,
    lookup,
    bloom_prefilter,
    union_all,
    drop_nulls,
)
from samplegate.runtime.scratch import materialize
from samplegate.runtime.tasks import map_records
from samplegate.template import ENTRY_COLUMNS

_log = logging.getLogger(__name__)

MAX_CLAIMS_PER_TASK = 20_000

CLAIM_COLUMNS = (
    "request_id",
    "turn",
    "is_addition",
    *ENTRY_COLUMNS,
    "id_column",
    "id_value",
    "is_held",
    "is_known",
)
CLAIM_FAILS = "is_known AND is_held = is_addition"

_ID_KEY = ["study", "id_column", "id_value"]
_ENTRY_KEY = ["study", "sample_id"]


def unpivot_ids(entries: DataFrame) -> DataFrame:
    """Unpivot each entry's non-null ids into ``id_column`` and ``id_value`` rows."""
    stack_expr = "stack(2, 'sample_id', sample_id, 'global_sample_id', global_sample_id) AS (id_column, id_value)"
    return drop_nulls(entries.selectExpr("*", stack_expr), "id_value")


def resolve_claims(
    claims: DataFrame,
    registry: DataFrame,
    max_claims_per_task: int = MAX_CLAIMS_PER_TASK,
) -> DataFrame:
    """Fill in the flags that ``claims`` depend on and add the request-level ``is_rejected`` column."""
    pending = materialize(
        claims.select(*CLAIM_COLUMNS, F.lit(False).alias("is_rejected"))
    )
    claimed_ids = lookup(
        bloom_prefilter(unpivot_ids(registry), pending, _ID_KEY),
        pending.select(*_ID_KEY).distinct(),
        _ID_KEY,
        "left_semi",
    )
    held_entries = materialize(claimed_ids.select(*ENTRY_COLUMNS).distinct())
    resolved_batches, backlog_sizes = [], []
    while True:
        evaluated = materialize(_resolve_independent_claims(pending, held_entries))
        request_states = materialize(_compute_request_states(evaluated))
        claims_with_state = evaluated.join(request_states, "request_id")
        resolved_batches.append(
            claims_with_state.where("NOT is_open").select(*pending.columns)
        )
        backlog_sizes.append(
            request_states.where("is_open").agg(F.sum("n_claims")).first()[0] or 0
        )
        _log.info(
            "After pass %d, %d claims belong to open requests",
            len(backlog_sizes),
            backlog_sizes[-1],
        )
        if not backlog_sizes[-1]:
            break

        changes = get_accepted_changes(resolved_batches[-1])
        pending = _mark_new_studies(
            claims_with_state.where("is_open").select(*pending.columns), changes
        )
        held_entries = apply_changes(held_entries, changes)
        if backlog_sizes[-1] <= max_claims_per_task:
            resolved_batches.append(
                _decide_in_order(pending, held_entries, fits_one_task=True)
            )
            break
        pending = materialize(pending)
        held_entries = materialize(held_entries)
        # Each pass resolves one step per dependency chain. If two passes cannot halve the backlog, the chains are long.
        if len(backlog_sizes) > 2 and backlog_sizes[-1] > backlog_sizes[-3] / 2:
            resolved_batches.append(
                _decide_in_order(pending, held_entries, fits_one_task=False)
            )
            break
    return materialize(union_all(resolved_batches))


def get_accepted_changes(resolved_claims: DataFrame) -> DataFrame:
    """Return one row per entry inserted or deleted by an accepted request."""
    accepted = resolved_claims.where(
        "NOT is_rejected AND is_known AND id_column = 'sample_id' AND id_value IS NOT NULL"
    )
    return accepted.select("request_id", "turn", "is_addition", *ENTRY_COLUMNS)


def apply_changes(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes from ``changes`` to ``entries``, using the latest change per entry by ``turn``."""
    latest_changes = changes.groupBy(*_ENTRY_KEY).agg(
        F.max_by(F.struct("is_addition", *entries.columns), "turn").alias("change")
    )
    upserts = (
        latest_changes.where("change.is_addition")
        .select("change.*")
        .drop("is_addition")
    )
    return upserts.unionByName(entries.join(latest_changes, _ENTRY_KEY, "left_anti"))


def _resolve_independent_claims(
    pending: DataFrame, held_entries: DataFrame
) -> DataFrame:
    """Fill in the flags that do not depend on the outcome of earlier pending requests."""
    active = pending.where("NOT is_rejected")
    additions = active.where("is_addition")
    first_removals = (
        active.where("NOT is_addition")
        .groupBy(*_ENTRY_KEY)
        .agg(F.min("turn").alias("first_removal"))
    )
    held_ids = unpivot_ids(lookup(held_entries, first_removals, _ENTRY_KEY)).withColumn(
        "stays", F.isnull("first_removal")
    )
    id_states = (
        union_all([held_ids, additions.select(*_ID_KEY, "turn")])
        .groupBy(*_ID_KEY)
        .agg(
            F.expr("bool_or(stays) AS stays"),
            F.expr("max(first_removal) AS held_until"),
            F.expr("min(turn) AS first_add"),
        )
    )
    first_entries = additions.groupBy("study").agg(F.min("turn").alias("first_entry"))
    flag_exprs = {
        "is_held": """CASE
            WHEN stays OR held_until >= turn THEN true
            WHEN stays IS NULL AND (first_add < turn) IS NOT TRUE THEN false
        END""",
        "is_known": "IF(first_entry < turn, NULL, false)",
    }
    return (
        lookup(lookup(pending, id_states, _ID_KEY), first_entries, ["study"])
        .withColumns(
            {name: F.coalesce(name, F.expr(expr)) for name, expr in flag_exprs.items()}
        )
        .select(*CLAIM_COLUMNS)
    )


def _compute_request_states(claims: DataFrame) -> DataFrame:
    """Aggregate claims per request. Rejected requests stay open until fully evaluated, so every violation is reported."""
    return claims.groupBy("request_id").agg(
        F.expr(f"bool_or({CLAIM_FAILS}) IS TRUE AS is_rejected"),
        F.expr(f"bool_or(is_known IS NULL OR ({CLAIM_FAILS}) IS NULL) AS is_open"),
        F.expr("count(*) AS n_claims"),
    )


def _mark_new_studies(pending: DataFrame, changes: DataFrame) -> DataFrame:
    first_additions = (
        changes.where("is_addition")
        .groupBy("study")
        .agg(F.min("turn").alias("founded"))
    )
    is_known = F.expr("IF(founded < turn, true, is_known)")
    return (
        lookup(pending, first_additions, ["study"])
        .withColumn("is_known", is_known)
        .drop("founded")
    )


def _decide_in_order(
    pending: DataFrame, held_entries: DataFrame, fits_one_task: bool
) -> DataFrame:
    # A removal also frees the matched entry's global id, so attach that id to the claim.
    holder_ids = held_entries.selectExpr(*_ENTRY_KEY, "global_sample_id AS holder_id")
    claims = lookup(pending, holder_ids, _ENTRY_KEY).withColumn(
        "global_sample_id", F.expr("IF(is_addition, global_sample_id, holder_id)")
    )
    claims = lookup(
        claims, count_rows(unpivot_ids(held_entries), _ID_KEY, "n_holders"), _ID_KEY
    )
    if fits_one_task:
        return _resolve_sequentially(claims.withColumn("chain", F.lit(0))).select(
            *pending.columns
        )

    flagged = materialize(_flag_contested_claims(claims, pending))
    uncontested = flagged.where("NOT is_contested")
    summaries = uncontested.selectExpr(
        "request_id",
        "turn",
        "is_addition",
        "awaited_study AS study",
        "is_held",
        "is_known",
        "is_rejected",
    )
    sequential_input = materialize(
        union_all([flagged.where("is_contested"), summaries.distinct()])
    )
    resolved = materialize(_resolve_sequentially(_assign_chains(sequential_input)))

    grouped_summaries = resolved.where("id_column IS NULL").groupBy(
        "request_id", F.col("study").alias("awaited_study")
    )
    outcomes = grouped_summaries.agg(
        F.bool_or("is_known").alias("came_to_be_known"),
        F.bool_or("is_rejected").alias("failed"),
    )
    resolved_uncontested = lookup(
        uncontested, outcomes, ["request_id", "awaited_study"], match_nulls=True
    ).withColumns(
        {
            "is_known": F.coalesce("is_known", "came_to_be_known"),
            "is_rejected": F.col("failed"),
        }
    )
    return union_all(
        df.select(*pending.columns)
        for df in (resolved.where("id_column IS NOT NULL"), resolved_uncontested)
    )


def _resolve_sequentially(chained_claims: DataFrame) -> DataFrame:
    claims = chained_claims.fillna(0, ["n_holders"]).select(*_Claim._fields)
    return map_records(
        claims.repartition("chain").sortWithinPartitions("chain", "turn"),
        _resolve_chains,
        claims.schema,
    )


def _flag_contested_claims(claims: DataFrame, pending: DataFrame) -> DataFrame:
    """Add ``is_contested``: true if some claim on one of the entry's ids has an unresolved ``is_held``.

    Also set ``awaited_study`` to the study if some claim on that study has an unresolved ``is_known``.
    """
    unresolved = pending.where("is_held IS NULL")
    for column in ("sample_id", "global_sample_id"):
        contested_ids = (
            unresolved.where(F.col("id_column") == column)
            .selectExpr("study", f"id_value AS {column}")
            .distinct()
        )
        claims = lookup(
            claims,
            contested_ids.withColumn(f"awaits_{column}", F.lit(True)),
            ["study", column],
        )
    unresolved_studies = (
        pending.where("is_known IS NULL")
        .selectExpr("study", "study AS awaited_study")
        .distinct()
    )
    is_contested = F.expr("(awaits_sample_id OR awaits_global_sample_id) IS TRUE")
    return lookup(claims, unresolved_studies, ["study"]).withColumn(
        "is_contested", is_contested
    )


def _assign_chains(claims: DataFrame) -> DataFrame:
    """Assign the same ``chain`` to requests that share an id or a study with an unresolved ``is_known``."""
    unresolved_studies = claims.where("is_known IS NULL").select("study").distinct()
    request_keys = union_all(
        [
            unpivot_ids(claims.select("request_id", *ENTRY_COLUMNS)).select(
                "request_id", *_ID_KEY
            ),
            lookup(claims, unresolved_studies, ["study"], "left_semi").select(
                "request_id", "study"
            ),
        ]
    )
    min_request_ids = request_keys.groupBy(*_ID_KEY).agg(
        F.min("request_id").alias("other")
    )
    edges = lookup(request_keys, min_request_ids, _ID_KEY, match_nulls=True).selectExpr(
        "0 AS scope", "request_id AS node", "other"
    )
    chains = connected_components(edges.distinct()).selectExpr(
        "node AS request_id", "component AS chain"
    )
    return claims.join(chains, "request_id", "left").withColumn(
        "chain", F.coalesce("chain", "request_id")
    )


_Claim = namedtuple("_Claim", [*CLAIM_COLUMNS, "is_rejected", "n_holders", "chain"])


def _resolve_chains(records: Iterator[tuple]) -> Iterator[_Claim]:
    for _, chain_claims in groupby(map(_Claim._make, records), attrgetter("chain")):
        state = _ChainState()
        for _, request_claims in groupby(chain_claims, attrgetter("request_id")):
            yield from state.answer(request_claims)


class _ChainState:
    """Tracks the registry changes made so far by the requests in one chain."""

    def __init__(self):
        self.holders_gained = Counter()
        self.added_global_id = {}
        self.founded_studies = set()

    def answer(self, request_claims: Iterable[_Claim]) -> list[_Claim]:
        claims = [self._with_facts(claim) for claim in request_claims]
        if any(
            claim.is_known and claim.is_held == claim.is_addition for claim in claims
        ):
            return [claim._replace(is_rejected=True) for claim in claims]
        self.founded_studies.update(
            claim.study for claim in claims if claim.is_addition
        )
        for claim in claims:
            if (
                claim.is_known
                and claim.id_column == "sample_id"
                and claim.id_value is not None
            ):
                self._apply(claim)
        return claims

    def _with_facts(self, claim: _Claim) -> _Claim:
        n_holders = (
            claim.n_holders
            + self.holders_gained[claim.study, claim.id_column, claim.id_value]
        )
        return claim._replace(
            is_held=n_holders > 0 if claim.is_held is None else claim.is_held,
            is_known=(
                claim.study in self.founded_studies
                if claim.is_known is None
                else claim.is_known
            ),
        )

    def _apply(self, claim: _Claim) -> None:
        entry_key = claim.study, claim.sample_id
        if claim.is_addition:
            global_id = self.added_global_id[entry_key] = claim.global_sample_id
        else:
            global_id = self.added_global_id.pop(entry_key, claim.global_sample_id)
        delta = 1 if claim.is_addition else -1
        self.holders_gained[claim.study, "sample_id", claim.sample_id] += delta
        self.holders_gained[claim.study, "global_sample_id", global_id] += delta
