"""Export the registry as nested JSON, one document per study.

Each entry is written on its own line. The result is standard JSON that any tool can parse, and Spark
can read a very large document back in splits::

    {"ALDER": {
    "T-1":["ALDER_000001_s1","007"],
    "T-2":["ALDER_000002_s1",null]
    }}
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplegate.functions.names import safe_file_name
from samplegate.runtime.files import Folder
from samplegate.sinks.documents import write_documents


def write_registry_documents(
    entries: DataFrame, root: str, studies: DataFrame | None = None
) -> DataFrame:
    """Write one JSON document per study under ``root``; return each file's ``path`` and ``n_bytes``.

    If given, ``studies`` must include every study in ``entries``. By default, only studies with entries are written.
    """
    path = F.format_string("study-%s.json", safe_file_name(F.col("study"))).alias(
        "path"
    )
    header = F.regexp_replace(
        F.to_json(F.create_map("study", F.lit(0))), r"0\}\z", " {\n"
    )
    document_columns = [
        header.alias("opening"),
        F.lit("\n}}\n").alias("closing"),
        F.lit(False).alias("may_replace"),
    ]
    documents = (
        (entries if studies is None else studies)
        .select("study")
        .distinct()
        .select("study", path, *document_columns)
    )
    entry_json = F.to_json(
        F.create_map("sample_id", F.array("global_sample_id", "clinical_id"))
    )
    fragments = entries.select(
        "study",
        F.col("sample_id").alias("position"),
        F.btrim(entry_json, F.lit("{}")).alias("text"),
    )
    Folder(entries.sparkSession, root).make_folder()
    return write_documents(documents, fragments, root, separator=",\n", key="study")


def read_exported_entries(spark: SparkSession, root: str) -> DataFrame:
    """Read an export and return the ``study``, ``sample_id`` and ``entry_ids`` pair of each entry."""
    lines = spark.read.text(root, lineSep="\n").selectExpr(
        "_metadata.file_name AS document", "value AS line"
    )
    studies = lines.where("startswith(line, '{')").selectExpr(
        "document", "json_object_keys(line || '}}')[0] AS study"
    )
    entry_expr = (
        "from_json('{' || rtrim(',', line) || '}', 'map<string, array<string>>')"
    )
    entries = lines.where("""startswith(line, '"')""").selectExpr(
        "document", f"explode_outer({entry_expr}) AS (sample_id, entry_ids)"
    )
    return entries.join(studies, "document").select("study", "sample_id", "entry_ids")
