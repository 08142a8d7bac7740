"""Registry change requests as plain CSV lists, with one record per ID.

A list of additions has ``study``, ``sample_id``, ``global_sample_id`` and ``clinical_id``; a list of removals has
only the first two. All are strings: an empty field is null, and ``""`` is the empty string. A list with multiple
requests also has ``request_id``, ``requested_at`` (ISO 8601 with a UTC offset) and ``entry_no``. A record without an
``entry_no`` represents a request with no IDs.
"""

from pyspark.sql import DataFrame, SparkSession

from samplegate.runtime.scratch import new_scratch_path
from samplegate.sources.delimited import CSV_DIALECT, read_csv_as_strings
from samplegate.sources.tables import Tables
from samplegate.template import ENTRY_COLUMNS

_ID_COLUMNS_BY_KIND = {"add": ENTRY_COLUMNS, "remove": ("study", "sample_id")}


def read_id_list(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a multi-request ID list, setting ``request_kind`` to ``kind`` (``add`` or ``remove``)."""
    request_exprs = [
        "bigint(request_id)",
        "timestamp(requested_at)",
        "bigint(entry_no)",
        f"'{kind}' AS request_kind",
    ]
    return read_csv_as_strings(spark, path).selectExpr(
        *request_exprs, *_ID_COLUMNS_BY_KIND[kind]
    )


def unpack_id_lists(tables: Tables) -> list[str]:
    """Write a collection's requests to scratch space and return the paths of the addition and removal lists."""
    columns_by_kind = {
        "add": ("entries", ["id.*"]),
        "remove": ("sample_ids", ["study", "id AS sample_id"]),
    }
    paths = []
    for kind, (array_column, id_exprs) in columns_by_kind.items():
        requests_df = tables.id_requests.where(f"request_kind = '{kind}'")
        exploded_df = requests_df.selectExpr(
            "*", f"posexplode_outer({array_column}) AS (place, id)"
        )
        paths.append(new_scratch_path(tables.spark, f"ids-to-{kind}"))
        writer = exploded_df.selectExpr(
            "request_id", "requested_at", "place + 1 AS entry_no", *id_exprs
        ).write
        writer.options(
            **CSV_DIALECT, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        ).csv(paths[-1])
    return paths
