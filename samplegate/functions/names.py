"""Column expressions for file names and batch ids ("mids", such as ``m7``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tag that the studies' self-QC tool adds to a file name: the tool version and a date.
_QC_TAG_PATTERN = r"selfQC(?:V[0-9]+)?_(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{6,8})"


def qc_tag(path: str) -> Column:
    """Extract the first self-QC tag from a path, such as ``selfQCV3_20240131``; null if there is none."""
    return F.regexp_substr(path, F.lit(_QC_TAG_PATTERN))


def tag_status(path: str) -> Column:
    """Return ``v2`` or ``v3`` for a supported self-QC version, otherwise ``no_tag`` or ``bad_version``."""
    return (
        F.when(qc_tag(path).isNull(), "no_tag")
        .when(F.col(path).contains("_selfQCV2_"), "v2")
        .when(F.col(path).contains("_selfQCV3_"), "v3")
        .otherwise("bad_version")
    )


def build_published_name(
    study: str = "study", path: str = "object_path", mid: str = "mid"
) -> Column:
    """Build an upload's published file name, ``{study}_{tag}_{mid}.csv``; null if any part is null."""
    return F.concat(study, F.lit("_"), qc_tag(path), F.lit("_"), mid, F.lit(".csv"))


def build_published_path(family: Column | str, file_name: Column | str) -> Column:
    """Build a manifest's relative path in the published tree, which has one folder per study family."""
    return F.concat(family, F.lit("/"), file_name)


def is_manifest_path(path: str) -> Column:
    """Check whether a path in the published tree is a CSV file directly inside a family folder."""
    return F.col(path).rlike(r"\A[^/]*/[^/]*\.csv\z")


def top_level_folder(path: Column | str) -> Column:
    return F.substring_index(path, "/", 1)


def mid_of_file(path: str) -> Column:
    """Extract the batch id from a published file's name: the part after the last ``_``."""
    return F.substring_index(
        F.replace(F.substring_index(path, "/", -1), F.lit(".csv")), "_", -1
    )


def batch_number(mid: str) -> Column:
    """Parse the number from a batch id: 2 for ``m2`` and ``m02``, null for ``M2`` and ``m2b``."""
    return F.regexp_substr(F.replace(mid, F.lit("m")), F.lit(r"\A[0-9]{1,9}\z")).cast(
        "bigint"
    )


def next_mid(number: str) -> Column:
    """Return the id of the batch that follows batch ``number``."""
    return F.concat(F.lit("m"), (F.col(number) + 1).cast("string"))


def to_utc_wall_time(timestamp: str) -> Column:
    """Convert a timestamp to UTC wall-clock time, regardless of the session time zone."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def snapshot_label(request_kind: str, study: str, timestamp: str) -> Column:
    """Build the label of the registry snapshot taken before a request, with minute precision."""
    removal_prefix = F.concat(F.lit("before_rm_"), F.coalesce(study, F.lit("")))
    prefix = F.when(F.col(request_kind) == "add", "before_add").otherwise(
        removal_prefix
    )
    formatted_time = F.to_csv(
        F.struct(to_utc_wall_time(timestamp)), {"timestampNTZFormat": "yyyyMMdd_HHmm"}
    )
    return F.concat(prefix, F.lit("_"), formatted_time)


def safe_file_name(text: Column) -> Column:
    """Build a file name from any string: a sanitized prefix plus a hash to avoid collisions."""
    sanitized_prefix = F.left(F.regexp_replace(text, "[^A-Za-z0-9]", "-"), F.lit(40))
    return F.concat_ws("-", sanitized_prefix, F.left(F.sha2(text, 256), F.lit(32)))
