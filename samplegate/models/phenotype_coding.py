"""Predict phenotype codes from free-text diagnoses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplegate.operators.frames import count_rows, lookup, drop_nulls
from samplegate.operators.vocabulary import Vocabulary
from samplegate.runtime.scratch import materialize

_SMOOTHING = 0.1
_WORD_PRIOR_WEIGHT = 3


def suggest_phenotypes(
    master: DataFrame, submitted: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return each submitted diagnosis's most likely phenotype, its probability and the count of agreeing rows.

    Each master row with the same phrase and an allowed phenotype counts as one vote. A word-level naive
    Bayes prior adds a few pseudo-counts, which dominate for rare and unseen phrases. The model is a
    DataFrame of counts joined to the diagnoses, so it does not need to fit on one machine.
    """
    labelled = drop_nulls(master, "diagnosis", "phenotype").where(
        ~vocabulary.rejects("phenotype")
    )
    term_counts = materialize(
        _explode_terms(count_rows(labelled, ["diagnosis", "phenotype"]), _phrase_term())
        .groupBy("term", "phenotype")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    submitted_counts = materialize(
        count_rows(drop_nulls(submitted, "diagnosis"), ["diagnosis", "phenotype"])
    )
    return (
        lookup(
            submitted_counts,
            _predict_phenotype(
                submitted_counts.select("diagnosis").distinct(), term_counts
            ),
            ["diagnosis"],
        )
        .groupBy("diagnosis", "suggested_phenotype", "confidence")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(IF(phenotype = suggested_phenotype, n_rows, 0)) AS n_agreeing"),
        )
        .select(
            "diagnosis", "n_rows", "suggested_phenotype", "confidence", "n_agreeing"
        )
    )


def _tokenize_diagnosis() -> Column:
    return F.regexp_extract_all(F.lower("diagnosis"), F.lit(r"\p{L}+"), 0)


def _phrase_term() -> Column:
    return F.concat(F.lit("="), F.array_join(_tokenize_diagnosis(), " "))


def _explode_terms(diagnoses: DataFrame, *extra_terms: Column) -> DataFrame:
    """Explode each diagnosis into ``term`` rows: its tokens, the ``*`` sentinel and any ``extra_terms``."""
    return diagnoses.withColumn(
        "term",
        F.explode(
            F.array_union(_tokenize_diagnosis(), F.array(F.lit("*"), *extra_terms))
        ),
    )


def _predict_phenotype(diagnoses: DataFrame, term_counts: DataFrame) -> DataFrame:
    # Each window partition holds only one row per phenotype.
    window = Window.partitionBy("diagnosis")
    odds = F.exp(F.col("score") - F.max("score").over(window))
    votes = F.zeroifnull("n_rows") + _WORD_PRIOR_WEIGHT * F.col("odds") / F.sum(
        "odds"
    ).over(window)
    return (
        lookup(
            _compute_naive_bayes_scores(diagnoses, term_counts).withColumn(
                "term", _phrase_term()
            ),
            term_counts,
            ["term", "phenotype"],
        )
        .withColumn("odds", odds)
        .withColumn("votes", votes)
        .withColumn(
            "confidence", F.round(F.col("votes") / F.sum("votes").over(window), 6)
        )
        .groupBy("diagnosis")
        .agg(F.max(F.struct("confidence", "phenotype")).alias("best"))
        .selectExpr(
            "diagnosis", "best.phenotype AS suggested_phenotype", "best.confidence"
        )
    )


def _compute_naive_bayes_scores(
    diagnoses: DataFrame, term_counts: DataFrame
) -> DataFrame:
    """Compute the naive Bayes log ``score`` for every (diagnosis, phenotype) pair."""
    term_counts = term_counts.where("NOT startswith(term, '=')")
    n_terms = term_counts.select(F.count_distinct("term")).scalar()
    phenotype_stats = (
        term_counts.groupBy("phenotype")
        .agg(
            F.expr("ln(max(IF(term = '*', n_rows, NULL))) AS log_prior"),
            F.sum("n_rows").alias("n_uses"),
        )
        .withColumn(
            "log_unseen", F.log(_SMOOTHING / (F.col("n_uses") + _SMOOTHING * n_terms))
        )
    )
    # Terms unseen for a phenotype add a constant penalty, so only pairs seen in training need a row.
    # The sentinel term ensures that every diagnosis joins to every phenotype.
    matched_terms = _explode_terms(diagnoses).join(term_counts, "term")
    gains = matched_terms.groupBy("diagnosis", "phenotype").agg(
        F.sum(F.log1p(F.col("n_rows") / _SMOOTHING)).alias("gain")
    )
    known_term_counts = matched_terms.groupBy("diagnosis").agg(
        F.count_distinct("term").alias("n_known")
    )
    scored = lookup(
        lookup(gains, known_term_counts, ["diagnosis"]), phenotype_stats, ["phenotype"]
    )
    return scored.selectExpr(
        "diagnosis", "phenotype", "log_prior + n_known * log_unseen + gain AS score"
    )
