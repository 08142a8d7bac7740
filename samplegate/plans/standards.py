"""Reference tables and source files used to validate manifests."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from samplegate.runtime.tasks import run_concurrently
from samplegate.sources.tables import Tables
from samplegate.sources.unpack import (
    unpack_corrections,
    unpack_exclusions,
    unpack_published,
)


@dataclass(frozen=True)
class ReferenceData:
    """Reference tables: studies and their families, controlled vocabularies, and ID registry entries."""

    studies: DataFrame
    vocabularies: DataFrame
    registry: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> Self:
        return cls(tables.studies, tables.vocabularies, tables.id_registry)

    def tables(self) -> list[DataFrame]:
        return [self.studies, self.vocabularies, self.registry]


@dataclass(frozen=True)
class SourcePaths:
    """Paths to the published manifest directory and the manually maintained exclusion and correction lists."""

    published_root: str
    exclusions: str
    corrections: str

    @classmethod
    def unpacked_from(cls, tables: Tables) -> Self:
        unpackers = unpack_published, unpack_exclusions, unpack_corrections
        return cls(
            *run_concurrently(
                tables.spark, [partial(unpack, tables) for unpack in unpackers]
            )
        )
