"""Load each study family's history and combine submissions with it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.operators.families import get_distinct_families
from samplegate.operators.history import (
    assemble_history,
    filter_in_sequence,
    count_samples_per_batch,
    check_batch_sequence,
)
from samplegate.operators.pools import OWNER_KEY, build_pool
from samplegate.runtime.scratch import dropping_intermediates
from samplegate.sinks.store import VersionedStore, Version
from samplegate.template import MANIFEST_COLUMNS


@dropping_intermediates()
def load_history(
    families: DataFrame,
    master: DataFrame,
    studies: DataFrame,
    published_root: str,
    out: str,
) -> Version:
    """Write the history ``rows`` of each ``study_family``, along with its status and ``batches``."""
    history = assemble_history(families, master, studies, published_root)
    with VersionedStore(master.sparkSession, out).new_version() as version:
        version.save_all(rows=history.rows, batches=count_samples_per_batch(history))
    return version


@dropping_intermediates()
def combine(
    submissions: DataFrame,
    rows: DataFrame,
    master: DataFrame,
    studies: DataFrame,
    published_root: str,
    out: str,
) -> Version:
    """Check each submission against its family's batch sequence, and pool the accepted ones with the history.

    Writes ``verdicts`` and ``pool``. Use ``operators.pools.expand_pool`` to get a submission's combined
    rows from the pool.
    """
    history = assemble_history(
        get_distinct_families(submissions, studies), master, studies, published_root
    )
    with VersionedStore(master.sparkSession, out).new_version() as version:
        verdicts = version.save(
            "verdicts", check_batch_sequence(submissions, rows, history, studies)
        )
        pool = build_pool(
            filter_in_sequence(verdicts),
            rows.withColumn("origin", F.lit("submission")),
            history.rows,
        )
        version.save("pool", pool.select(*OWNER_KEY, "origin", *MANIFEST_COLUMNS))
    return version
