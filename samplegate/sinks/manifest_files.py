"""Write manifests as named CSV files, preserving each study's column order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.functions.text import to_csv_line, string_array
from samplegate.sinks.documents import write_documents
from samplegate.template import MANIFEST_COLUMNS


def render_manifest_lines(manifests: DataFrame, rows: DataFrame) -> DataFrame:
    """Render the rows of ``manifests`` (``submission_id``, ``path``, ``header_names``) as CSV lines."""
    column_names = string_array(MANIFEST_COLUMNS)
    column_positions = F.transform(
        F.array_compact("header_names"),
        lambda name: F.array_position(column_names, name),
    )
    layouts_df = manifests.select(
        "submission_id", "path", column_positions.cast("array<int>").alias("places")
    )
    cells_df = rows.select(
        "submission_id", "row_no", F.array(*MANIFEST_COLUMNS).alias("cells")
    )
    line = to_csv_line(
        F.transform("places", lambda position: F.element_at("cells", position))
    )
    return cells_df.join(layouts_df, "submission_id").select(
        "path", F.col("row_no").alias("position"), line.alias("text")
    )


def write_manifests(manifests: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Write each manifest's header and lines to its ``path`` under ``root``; return each file's path and size."""
    header = to_csv_line(F.array_compact("header_names"))
    documents = manifests.select(
        "path", "may_replace", header.alias("opening"), F.lit("").alias("closing")
    )
    return write_documents(documents, lines.join(manifests, "path", "left_semi"), root)
