"""Detection of batches whose distribution drifts from their study's history, e.g. due to swapped codes or plates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplegate.functions.text import to_number
from samplegate.operators.families import with_family
from samplegate.operators.frames import count_rows, lookup, union_all, drop_nulls
from samplegate.runtime.scratch import materialize

_COMPARISON_KEY = ["submission_id", "plate_name"]

# A feature is anomalous if its shift is both statistically significant and large enough to matter.
_IS_ANOMALOUS = "z_score >= 4 AND shift >= 0.3 AND least(n_batch, n_history) >= 5"


def compute_feature_shifts(
    submissions: DataFrame,
    submitted_rows: DataFrame,
    master: DataFrame,
    studies: DataFrame,
) -> DataFrame:
    """Measure the distribution shift of each submission and feature against its study family's master rows.

    Output rows with a ``plate_name`` compare only that plate, since one swapped plate barely affects a large batch.
    ``shift`` is the fraction of the batch that would have to change to match the history (total variation
    distance). ``z_score`` is the chi-squared homogeneity statistic on a normal scale (Wilson and Hilferty,
    1931). ``excess_value`` is the most overrepresented value in the batch. Features that are always null in the
    batch or the history are omitted. DNA measurements are counted per sample, other features per participant.
    """
    feature_key = ["study_family", "feature"]
    value_key = ["study_family", "feature", "value"]
    submission_families = with_family(submissions, studies).select(
        "submission_id", "study_family"
    )
    exploded_rows = submitted_rows.withColumn(
        "plate_name", F.explode(F.expr("array_distinct(array(NULL, plate_name))"))
    )
    batch_counts = _count_feature_values(exploded_rows, _COMPARISON_KEY).join(
        submission_families, "submission_id"
    )
    history_counts = _count_feature_values(
        with_family(master, studies), ["study_family"]
    ).withColumnRenamed("n_rows", "n_before")
    batch_sizes = batch_counts.groupBy(*_COMPARISON_KEY, "feature").agg(
        F.sum("n_rows").alias("n_batch")
    )
    history_sizes = history_counts.groupBy(*feature_key).agg(
        F.sum("n_before").alias("n_history"), F.count("*").alias("n_values")
    )
    value_counts = lookup(batch_counts, history_counts, value_key).fillna(
        0, ["n_before"]
    )
    counts_with_totals = lookup(
        lookup(value_counts, history_sizes, feature_key, "inner"),
        batch_sizes,
        [*_COMPARISON_KEY, "feature"],
        match_nulls=True,
    )
    # Both statistics need only the values present in the batch, which avoids fanning out the history's values.
    return (
        counts_with_totals.withColumn(
            "excess", F.expr("n_rows / n_batch - n_before / n_history")
        )
        .groupBy(*_COMPARISON_KEY, "feature", "n_batch", "n_history")
        .agg(
            F.expr("round(sum(greatest(excess, 0)), 6) AS shift"),
            F.expr("max_by(value, struct(excess, value)) AS excess_value"),
            F.expr(
                "sum(n_rows * (n_rows / (n_rows + n_before))) / n_batch AS concentration"
            ),
            F.expr(
                "greatest(max(n_values) + count_if(n_before = 0) - 1, 1) AS freedom"
            ),
        )
        .withColumn("share", F.expr("n_batch / (n_batch + n_history)"))
        .withColumn(
            "chi_squared",
            F.expr(
                "(n_batch + n_history) * greatest(concentration - share, 0) / (1 - share)"
            ),
        )
        .withColumn("variance", F.expr("2 / (9 * freedom)"))
        .withColumn(
            "z_score",
            F.expr(
                "round((cbrt(chi_squared / freedom) - 1 + variance) / sqrt(variance), 3)"
            ),
        )
        .selectExpr(
            *_COMPARISON_KEY,
            "feature",
            "n_batch",
            "n_history",
            "shift",
            "z_score",
            "excess_value",
            f"{_IS_ANOMALOUS} AS is_unusual",
        )
    )


def flag_anomalous_batches(submissions: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return each submission's anomaly flag, its anomalous features and plates, and its most significant shift."""
    summary = shifts.groupBy("submission_id").agg(
        F.expr("count_if(plate_name IS NULL) AS n_compared"),
        F.expr("sort_array(collect_set(IF(is_unusual, feature, NULL))) AS features"),
        F.expr("sort_array(collect_set(IF(is_unusual, plate_name, NULL))) AS plates"),
        F.expr("max(struct(is_unusual, z_score, feature, shift, excess_value)) AS top"),
    )
    return submissions.join(summary, "submission_id", "left").selectExpr(
        "submission_id",
        "study",
        "mid",
        "top.is_unusual IS TRUE AS is_unusual",
        "coalesce(features, array()) AS unusual_features",
        "coalesce(plates, array()) AS unusual_plates",
        "coalesce(n_compared, 0) AS n_features_compared",
        *(
            f"top.{name} AS top_{name}"
            for name in ("feature", "excess_value", "shift", "z_score")
        ),
    )


def _count_feature_values(samples: DataFrame, keys: list[str]) -> DataFrame:
    participant_features = {
        "sex": F.col("biological_sex_for_qc"),
        # Swapping a study's sex codes leaves a balanced distribution unchanged, but alters the raw-to-QC mapping.
        "sex_coding": F.expr("sex || ' -> ' || biological_sex_for_qc"),
        "phenotype": F.col("phenotype"),
        "age": _fixed_width_bin(to_number("age"), 10),
        "age_of_onset": _fixed_width_bin(to_number("age_of_onset"), 10),
    }
    sample_features = {
        "dna_volume": _log2_bin(to_number("dna_volume")),
        "dna_conc": _log2_bin(to_number("dna_conc")),
        "r260_280": _fixed_width_bin(to_number("r260_280"), 0.25),
    }
    # Deduplicate by participant so that one donor with many samples does not look like a shift.
    participants = (
        samples.withColumns(participant_features)
        .select(*keys, "participant_id", *participant_features)
        .distinct()
    )
    feature_values = union_all(
        observations.unpivot(keys, list(features), "feature", "value")
        for observations, features in [
            (participants, participant_features),
            (samples.withColumns(sample_features), sample_features),
        ]
    )
    return drop_nulls(
        materialize(count_rows(feature_values, [*keys, "feature", "value"])), "value"
    )


def _fixed_width_bin(value: Column, width: float) -> Column:
    return F.concat(
        F.lit("from "), (value - F.pmod(value, F.lit(width))).cast("string")
    )


def _log2_bin(value: Column) -> Column:
    """Bin values on a log2 scale, since a change of unit or dilution scales a measurement multiplicatively."""
    return F.concat(
        F.lit("from "), F.pow(F.lit(2), F.floor(F.log2(value))).cast("string")
    )
