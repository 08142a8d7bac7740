"""CSV reports that curators send back to a study. Empty reports are not written.

A conflict report has one folder per compared column and one file per submission. All files of a report
type are written in a single pass, regardless of the number of columns and submissions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplegate.functions.names import safe_file_name
from samplegate.functions.text import to_csv_line, nulls_last_key, string_array
from samplegate.operators.conflicts import (
    DESIGN_COLUMNS,
    DESIGN_CONTEXT_COLUMNS,
    SAMPLE_ID_COLUMNS,
)
from samplegate.operators.frames import lookup
from samplegate.sinks.documents import write_documents
from samplegate.template import RAW_COLUMN_BY_CODED

_LEADING = ("submission_id", "participant_id")
_TRAILING = ("replacing_value", "study")


def write_wide_reports(wide_df: DataFrame, root: str) -> None:
    """Write ``inconsistency_{column}``: one row per participant and one column per replicate in the file, sorted as text."""
    report_df = wide_df.where("status = 'ok'").withColumn(
        "path", _report_path("inconsistency")
    )
    # Wrap each replicate in an array: a replicate can be null, which collect_set drops and map keys do not allow.
    replicate_keys = F.transform("replicates", lambda replicate: F.array(replicate))
    grouped = report_df.withColumn("boxed", F.explode(replicate_keys)).groupBy(
        "path", "column_name"
    )
    files_df = grouped.agg(
        F.array_sort(F.flatten(F.collect_set("boxed"))).alias("headings")
    )

    replicate_headers = F.expr(
        "transform(headings, replicate -> column_name || '_' || coalesce(replicate, ''))"
    )
    header = F.concat(
        string_array(_LEADING), replicate_headers, string_array(_TRAILING)
    )
    value_map_df = report_df.withColumn(
        "value_of", F.map_from_arrays(replicate_keys, "replicate_values")
    )
    lines = lookup(value_map_df, files_df, ["path", "column_name"])
    values = F.transform(
        "headings", lambda replicate: F.col("value_of")[F.array(replicate)]
    )
    cells = F.concat(_to_string_array(_LEADING), values, _to_string_array(_TRAILING))
    _write_csv_reports(
        files_df.select("path", header),
        lines.select("path", "participant_id", cells),
        root,
    )


def write_long_reports(long_df: DataFrame, columns: Sequence[str], root: str) -> None:
    """Write ``long_inconsistency_{column}``: one row per sample, with only the context relevant to that column."""

    def build_layout(column: str) -> dict[str, str]:
        """Map each CSV header name to its source column in ``long_df``."""
        id_columns = {name: name for name in ("submission_id", *SAMPLE_ID_COLUMNS)}
        if column in DESIGN_COLUMNS:
            return id_columns | {name: name for name in DESIGN_CONTEXT_COLUMNS}
        raw_columns = (
            {RAW_COLUMN_BY_CODED[column]: "raw_value"}
            if column in RAW_COLUMN_BY_CODED
            else {}
        )
        return id_columns | raw_columns | {column: "checked_value"}

    layouts = [
        (F.col("column_name") == column, build_layout(column)) for column in columns
    ]
    header = F.coalesce(
        *(F.when(condition, string_array(layout)) for condition, layout in layouts)
    )
    cells = F.coalesce(
        *(
            F.when(condition, _to_string_array(list(layout.values())))
            for condition, layout in layouts
        )
    )
    lines = long_df.withColumn("path", _report_path("long_inconsistency"))
    _write_csv_reports(
        lines.select("path", header).distinct(),
        lines.select("path", nulls_last_key("global_sample_id"), cells),
        root,
    )


def build_unmatched_id_report(unmatched_df: DataFrame) -> dict[str, DataFrame]:
    """Build the ``unmatched_ids`` report: one row per sample that does not match the registry."""
    columns = [
        "submission_id",
        "study",
        "sample_id",
        "global_sample_id",
        "clinical_id",
        "manifest_id",
        "phenotype",
    ]
    return (
        {}
        if unmatched_df.isEmpty()
        else {"unmatched_ids": unmatched_df.select(*columns, "cause")}
    )


def _report_path(report_type: str) -> Column:
    safe_submission_id = safe_file_name(F.col("submission_id").cast("string"))
    return F.format_string(
        f"{report_type}_%s/submission-%s.csv", "column_name", safe_submission_id
    )


def _to_string_array(columns: Sequence[str]) -> Column:
    return F.array(*(F.col(column).cast("string") for column in columns))


def _write_csv_reports(headers: DataFrame, records: DataFrame, root: str) -> None:
    """Write CSV files from ``headers`` (path and column names per file) and ``records`` (path, position and cells per row)."""
    document_columns = (
        to_csv_line(F.col("names")).alias("opening"),
        F.lit("").alias("closing"),
        F.lit(True).alias("may_replace"),
    )
    lines = records.toDF("path", "position", "cells").withColumn(
        "text", to_csv_line(F.col("cells"))
    )
    write_documents(
        headers.toDF("path", "names").select("path", *document_columns),
        lines,
        root,
        makes_top_folders=True,
    )
