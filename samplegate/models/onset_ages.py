"""Estimation of the age of symptom onset from the age at diagnosis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplegate.functions.text import to_number
from samplegate.operators.frames import count_rows, drop_nulls

MAX_AGE = 120

_BAND_YEARS = 10
_MIN_ROWS_PER_BAND = 30


def estimate_onset_ages(master: DataFrame, submitted_rows: DataFrame) -> DataFrame:
    """Return the reported and expected onset age for each submitted row with a valid age at diagnosis.

    The expected onset is the age at diagnosis minus the median delay among master rows in the same age
    band. The median minimizes absolute error and is robust to data entry errors in the sheet.
    """
    median_delays = F.array(*map(F.lit, _compute_median_delays(master))).cast(
        "array<double>"
    )
    estimate = F.col("diagnosed") - F.get(median_delays, "band")
    expected = (
        F.when(estimate < 0, 0.0)
        .when(estimate > MAX_AGE, float(MAX_AGE))
        .otherwise(estimate)
    )
    return drop_nulls(_with_ages(submitted_rows), "diagnosed").select(
        "submission_id",
        "row_no",
        F.col("onset").alias("reported_onset"),
        expected.alias("expected_onset"),
    )


def _compute_median_delays(master: DataFrame) -> list[float | None]:
    """Return the median onset-to-diagnosis delay per age band. Sparse bands fall back to the overall median."""
    delays = _with_ages(master).select(
        "band", F.round(F.col("diagnosed") - F.col("onset"), 1).alias("delay")
    )
    # Rounding to 0.1 years limits each band's histogram to 2,401 rows, regardless of the size of the master sheet.
    histogram = drop_nulls(count_rows(delays, ["band", "delay"]), "delay")
    band_window = Window.partitionBy("band")
    medians = dict(
        histogram.withColumn("band", F.explode(F.array("band", F.lit(None))))
        .withColumns(
            {
                "n_up_to": F.sum("n_rows").over(band_window.orderBy("delay")),
                "n_all": F.sum("n_rows").over(band_window),
            }
        )
        .where(
            f"2 * n_up_to >= n_all AND (band IS NULL OR n_all >= {_MIN_ROWS_PER_BAND})"
        )
        .groupBy("band")
        .agg(F.min("delay"))
        .collect()
    )
    return [
        medians.get(band, medians.get(None))
        for band in range(MAX_AGE // _BAND_YEARS + 1)
    ]


def _with_ages(samples: DataFrame) -> DataFrame:
    ages = samples.withColumns(
        {
            "onset": _parse_valid_age("age_of_onset"),
            "diagnosed": _parse_valid_age("age_at_diagnosis"),
        }
    )
    return ages.withColumn(
        "band", F.floor(F.col("diagnosed") / _BAND_YEARS).cast("int")
    )


def _parse_valid_age(column: str) -> Column:
    years = to_number(column)
    return F.when(years.between(0, MAX_AGE), years)
