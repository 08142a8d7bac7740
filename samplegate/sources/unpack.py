"""Extract the files embedded in a collection's tables, leaving their content unchanged.

Each function writes to a new scratch folder and returns its path, for use by the file-based jobs.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from samplegate.runtime.files import Folder
from samplegate.runtime.scratch import new_scratch_path
from samplegate.sources.delimited import CSV_DIALECT
from samplegate.sources.folders import map_contents
from samplegate.sources.tables import Tables


def unpack_uploads(tables: Tables) -> str:
    """Extract the workbooks of the upload bucket."""
    return _unpack_files(tables.uploads.select("object_path", "workbook"), "uploads")


def unpack_published(tables: Tables) -> str:
    """Extract the directory tree of published manifests, including empty folders."""
    return _unpack_files(
        tables.finalized_files.selectExpr("file_path", "CAST(csv_text AS binary)"),
        "published",
    )


def unpack_archives(tables: Tables) -> str:
    """Extract each registry archive to ``{archive_id}.json``."""
    files = tables.registry_archives.selectExpr(
        "archive_id || '.json' AS path", "CAST(json_text AS binary)"
    )
    return _unpack_files(files, "archives")


def unpack_master_sheet(tables: Tables) -> str:
    return _unpack_csv(tables.master_samples, "master-sheet")


def unpack_corrections(tables: Tables) -> str:
    return _unpack_csv(tables.id_corrections, "corrections")


def unpack_exclusions(tables: Tables) -> str:
    path = new_scratch_path(tables.spark, "exclusions")
    tables.exclusion_lines.write.text(path)
    return path


def _unpack_csv(df: DataFrame, label: str) -> str:
    path = new_scratch_path(df.sparkSession, label)
    df.write.options(**CSV_DIALECT).csv(path)
    return path


def _unpack_files(files: DataFrame, label: str) -> str:
    root = new_scratch_path(files.sparkSession, label)
    folder = Folder(files.sparkSession, root)
    folder.make_folder()

    def write_file(chunks: Iterator[bytes], path: str) -> Iterator[tuple]:
        folder.make_folder_of(path)
        if not path.endswith("/"):
            with folder.writing(path) as stream:
                for chunk in chunks:
                    stream.write(chunk)
        yield (path,)

    map_contents(files.toDF("path", "content"), write_file, "path string").write.format(
        "noop"
    ).mode("append").save()
    return root
