"""Versioned storage for job outputs: numbered folders of plain Parquet tables and CSV reports.

Each run writes to a new folder and adds a commit marker once all output is written. Nothing is ever
overwritten or deleted, so a failed run leaves the previous version readable, and a rerun
cannot write duplicate rows. A store supports only one writer at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from samplegate.runtime.files import Folder
from samplegate.runtime.tasks import run_concurrently
from samplegate.sources.delimited import CSV_DIALECT

_log = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMMITTED"
_VERSION_FOLDER_PATTERN = re.compile(r"v(-?\d+)-[0-9a-f]+/")


class Version:
    """The output of one run. ``version[name]`` reads one of its tables."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        number: int,
        schemas: dict | None = None,
    ):
        self.spark = spark
        self.location = location
        self.number = number
        self.schemas = schemas or {}

    def __contains__(self, name: str) -> bool:
        return name in self.schemas

    def __getitem__(self, name: str) -> DataFrame:
        return read_together([self], name)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back, so that downstream steps don't recompute it."""
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        self.schemas[name] = df.schema.jsonValue()
        return self[name]

    def save_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write independent tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.save, name, df) for name, df in tables.items()]
        )

    def save_reports(self, reports: dict[str, DataFrame]) -> None:
        """Write each report as a folder of CSV part files with a header."""

        def write_report(name: str, report_df: DataFrame) -> None:
            report_df.write.options(**CSV_DIALECT).csv(self.path(name))

        run_concurrently(
            self.spark,
            [
                partial(write_report, name, report_df)
                for name, report_df in reports.items()
            ],
        )


class VersionedStore:
    """All versions of one job's output, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._folder = Folder(spark, self.root)

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return list(self.newest_first())[::-1]

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def newest_first(self) -> Iterator[Version]:
        listing = self._folder.list() if self._folder.exists() else ()
        matches = filter(
            None, (_VERSION_FOLDER_PATTERN.fullmatch(path) for path, _ in listing)
        )
        for number, folder in sorted(
            ((int(match[1]), match[0]) for match in matches), reverse=True
        ):
            if self._folder.exists(folder + _COMMIT_MARKER):
                with self._folder.open(folder + _COMMIT_MARKER) as marker:
                    schemas = json.loads(marker.read())
                yield Version(self.spark, f"{self.root}/{folder[:-1]}", number, schemas)

    def since_last(self, name: str) -> list[Version]:
        """Return the latest version containing table ``name`` and all later ones, or all versions if none has it."""
        versions = []
        for version in self.newest_first():
            versions.append(version)
            if name in version:
                break
        return versions[::-1]

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[Version]:
        """Open the next version for writing. It is committed only if the block exits without an error."""
        if number is None:
            number = latest.number + 1 if (latest := self.latest()) else 0
        folder = f"v{number:06d}-{uuid.uuid4().hex[:12]}"
        self._folder.make_folder(folder)
        version = Version(self.spark, f"{self.root}/{folder}", number)
        yield version
        if (latest := self.latest()) and latest.number >= number:
            raise RuntimeError(
                f"Another run has committed version {latest.number} of {self.root} meanwhile"
            )
        with self._folder.writing(f"{folder}/{_COMMIT_MARKER}") as marker:
            marker.write(json.dumps(version.schemas).encode())
        _log.info(
            "Committed %s with the tables %s", version.location, sorted(version.schemas)
        )


def read_together(versions: Iterable[Version], name: str) -> DataFrame:
    """Read table ``name`` from all versions that contain it, in a single scan."""
    matching_versions = [version for version in versions if name in version]
    if not matching_versions:
        raise KeyError(f"No table {name!r} has been written")
    reader = matching_versions[0].spark.read.schema(
        StructType.fromJson(matching_versions[0].schemas[name])
    )
    return reader.parquet(*(version.path(name) for version in matching_versions))
