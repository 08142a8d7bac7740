"""Size and data quality profiles of the master sheet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.functions.spans import any_column_varies
from samplegate.functions.text import is_one_of, string_array, to_number
from samplegate.operators.cleaning import flag_excluded
from samplegate.operators.families import with_family
from samplegate.operators.frames import count_rows, union_all, drop_nulls
from samplegate.operators.ordering import with_rank
from samplegate.runtime.scratch import materialize
from samplegate.template import (
    AGE_COLUMNS,
    MISSING_TOKENS,
    RAW_COLUMN_BY_CODED,
    REQUIRED_COLUMNS,
    TRAIT_COLUMNS,
)

PERCENTILES = (1, 25, 50, 75, 99)

# 2^14 HLL registers give a standard error of 0.8%; a rank error of 1/2000 is enough for integer percentiles.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 2000


def build_study_scorecard(
    master: DataFrame,
    exclusion_lines: DataFrame,
    studies: DataFrame,
    registry: DataFrame,
) -> DataFrame:
    """Compute size and quality metrics per study, ranked by share of complete, non-excluded, registered rows."""
    entries = registry.selectExpr(
        "study AS study_family", "sample_id", "true AS is_registered"
    )
    flagged = (
        with_family(
            flag_excluded(drop_nulls(master, "study"), exclusion_lines), studies
        )
        .withColumn(
            "is_incomplete",
            F.expr(" OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)),
        )
        .join(entries, ["study_family", "sample_id"], "left")
    )
    count_conditions = {
        "n_samples": "true",
        "n_incomplete": "is_incomplete",
        "n_excluded": "is_excluded",
        "n_unregistered": "is_registered IS NULL",
        "n_clean": "is_registered AND NOT is_incomplete AND NOT is_excluded",
    }
    totals = (
        flagged.groupBy("participant_id", "study")
        .agg(
            any_column_varies(*TRAIT_COLUMNS).alias("differs"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
        )
        .groupBy("study")
        .agg(
            F.expr("count(participant_id) AS n_participants"),
            F.expr("count_if(differs AND participant_id IS NOT NULL) AS n_conflicted"),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
    )
    batch_counts = master.groupBy("study").agg(
        F.count_distinct("manifest_id").alias("n_batches")
    )
    scores = totals.join(batch_counts, "study").selectExpr(
        "study",
        "n_samples",
        "n_participants",
        "n_batches",
        "n_conflicted",
        "n_incomplete",
        "n_excluded",
        "n_unregistered",
        "n_clean / n_samples AS clean_share",
    )
    return with_rank(
        materialize(scores), [], "clean_share", "quality_rank", descending=True
    )


def compute_release_counts(master: DataFrame, exclusion_lines: DataFrame) -> DataFrame:
    """Count samples, participants and studies after exclusions, rolled up by study type, phenotype and sex."""
    dimensions = ["study_type", "phenotype", "biological_sex_for_qc"]
    released = flag_excluded(master, exclusion_lines).where("NOT is_excluded")
    depth = (
        (len(dimensions) - F.bit_count(F.grouping_id()))
        .cast("int")
        .alias("group_depth")
    )
    # Use two rollups over pre-aggregated inputs: one rollup with two distinct counts would expand every row 12x.
    by_study = count_rows(released, [*dimensions, "study"]).rollup(*dimensions)
    by_participant = (
        released.select(*dimensions, "participant_id").distinct().rollup(*dimensions)
    )
    rollups = [
        by_study.agg(
            depth,
            F.sum("n_rows").alias("n_samples"),
            F.count_distinct("study").alias("n_studies"),
        ),
        by_participant.agg(
            depth, F.count_distinct("participant_id").alias("n_participants")
        ),
    ]
    counts = (
        F.max(name).alias(name) for name in ("n_samples", "n_participants", "n_studies")
    )
    return union_all(rollups).groupBy("group_depth", *dimensions).agg(*counts)


def profile_code_mappings(master: DataFrame) -> DataFrame:
    """Return the most frequent coded value per study, coded column and raw value, and how many rows differ from it."""
    stack_args = ", ".join(
        f"'{coded}', {raw}, {coded}" for coded, raw in RAW_COLUMN_BY_CODED.items()
    )
    group_keys = ["study", "column_name", "raw_value"]
    unpivoted = master.selectExpr(
        "study",
        f"stack({len(RAW_COLUMN_BY_CODED)}, {stack_args}) AS (column_name, raw_value, coded)",
    )
    return (
        count_rows(drop_nulls(unpivoted, *group_keys, "coded"), [*group_keys, "coded"])
        .groupBy(*group_keys)
        .agg(
            F.expr("min_by(coded, struct(-n_rows, coded)) AS usual_value"),
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_rows) - max(n_rows) AS n_other"),
            F.expr("count(*) AS n_values"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: nulls, missing-value tokens, padding, non-ASCII text, cardinality and max length."""
    value_counts = count_rows(
        df.unpivot([], df.columns, "column_name", "value"), ["column_name", "value"]
    )
    # Add a zero-count row per column so that every column is reported even if the input is empty.
    column_names = F.explode(string_array(df.columns)).alias("column_name")
    zero_counts = df.sparkSession.range(1).select(
        column_names, F.lit(0).alias("n_rows")
    )
    count_conditions = {
        "n_null": F.isnull("value"),
        "n_disguised": is_one_of("value", MISSING_TOKENS),
        "n_padded": F.expr("startswith(value, ' ') OR endswith(value, ' ')"),
        "n_non_ascii": F.expr("octet_length(value) > length(value)"),
    }
    return (
        union_all([value_counts, zero_counts])
        .groupBy("column_name")
        .agg(
            *(
                F.sum(F.when(condition, F.col("n_rows")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.count("value").alias("n_distinct"),
            F.max(F.length("value")).cast("bigint").alias("max_length"),
        )
    )


def approx_participant_counts(samples: DataFrame) -> DataFrame:
    """Count rows and estimate participants by country and phenotype. Totals merge the per-group HLL sketches."""
    dimensions = ["region_for_qc", "phenotype"]
    # The prefix keeps an empty id from being ignored by the sketch.
    sketch = F.hll_sketch_agg(F.expr("'#' || participant_id"), _SKETCH_BITS)
    return (
        samples.groupBy(*dimensions)
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
        .cube(*dimensions)
        .agg(
            F.get(
                string_array(["both", "region", "phenotype", "all"]),
                F.grouping_id().cast("int"),
            ).alias("grain"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "approx_participants"
            ),
        )
        .select("grain", *dimensions, "n_rows", "approx_participants")
    )


def approx_age_quantiles(samples: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and approximate percentiles of numeric ages per phenotype and age column."""
    ages = samples.unpivot("phenotype", AGE_COLUMNS, "column_name", "text").withColumn(
        "years", to_number("text")
    )
    quantiles = F.percentile_approx(
        "years", [percent / 100 for percent in PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        ages.groupBy("phenotype", "column_name")
        .agg(
            F.count("years").alias("n_values"),
            F.min("years").alias("min_age"),
            *(
                quantiles[index].alias(f"p{percent:02d}")
                for index, percent in enumerate(PERCENTILES)
            ),
            F.max("years").alias("max_age"),
        )
        .where("n_values > 0")
    )
