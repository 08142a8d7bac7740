"""Reader for nested registry documents: ``{study: {sample_id: [global_sample_id, clinical_id]}}``.

``from_json`` is too lenient to validate an archive: it coerces numbers to strings, ignores trailing
data and keeps both values of a duplicate key. Documents are parsed strictly on the executors instead.
Large documents are streamed; Spark then deduplicates their keys and determines whether they are well-formed.
"""

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.operators.frames import lookup, union_all
from samplegate.runtime.scratch import materialize
from samplegate.sources.folders import decode_files
from samplegate.sources.json_scanner import JsonScanner
from samplegate.sources.tables import string_schema_ddl
from samplegate.template import ENTRY_COLUMNS

MAX_IN_MEMORY_BYTES = 2 << 20

_RECORD_SCHEMA = (
    f"{string_schema_ddl(ENTRY_COLUMNS)}, problem string, study_no bigint, place bigint"
)
_NO_STUDIES = "Not an object of studies"
_NO_IDS = "An entry is not an array of ids"
_LONE_SURROGATE_MESSAGE = "An escape stands for half a surrogate pair"
_SURROGATE_PATTERN = re.compile(r"[\ud800-\udfff]")


class RegistryDocuments(NamedTuple):
    """Parsed documents, keyed by ``path``.

    ``entries``: the flattened entries of the well-formed documents.
    ``studies``: every ``study`` in a well-formed document, including those without entries.
    ``malformed``: the malformed documents, with the error message in ``problem``.
    """

    entries: DataFrame
    studies: DataFrame
    malformed: DataFrame


def read_registry_documents(
    files: DataFrame,
    root: str | None = None,
    max_bytes_at_once: int = MAX_IN_MEMORY_BYTES,
) -> RegistryDocuments:
    """Parse every document once. Malformed documents contribute no entries or studies.

    ``files`` has a ``path`` under ``root``, or ``path`` and ``content`` if ``root`` is None.
    Documents larger than ``max_bytes_at_once`` are streamed to limit task memory. This can change only the
    wording of a ``problem``.
    """
    records_df = materialize(
        decode_files(
            files,
            root,
            partial(_parse_records, max_bytes_at_once=max_bytes_at_once),
            _RECORD_SCHEMA,
        )
    )
    parsed_df = records_df.where("place IS NULL").drop("study_no", "place")
    streamed_df = records_df.where("place IS NOT NULL")
    if streamed_df.count():
        parsed_df = union_all([parsed_df, _deduplicate_json_keys(streamed_df)])
    return RegistryDocuments(
        entries=parsed_df.where("sample_id IS NOT NULL").drop("problem"),
        studies=parsed_df.where("sample_id IS NULL AND problem IS NULL").select(
            "path", "study"
        ),
        malformed=parsed_df.where("problem IS NOT NULL").select("path", "problem"),
    )


def _deduplicate_json_keys(streamed_df: DataFrame) -> DataFrame:
    """Keep the last value of each duplicate key in streamed documents, to match in-memory parsing."""
    study_groups = streamed_df.where("sample_id IS NULL").groupBy("path", "study")
    last_studies_df = materialize(study_groups.agg(F.max("study_no").alias("study_no")))
    current_df = lookup(
        streamed_df,
        last_studies_df,
        last_studies_df.columns,
        "left_semi",
        match_nulls=True,
    )
    last_member = F.max(
        F.struct("place", "global_sample_id", "clinical_id", "problem")
    ).alias("member")
    key_columns = ["path", "study", "sample_id"]
    deduplicated_df = materialize(
        current_df.groupBy(*key_columns)
        .agg(last_member)
        .select(*key_columns, "member.*")
    )
    errors_by_path = deduplicated_df.where("problem IS NOT NULL").groupBy("path")
    errors_df = materialize(
        errors_by_path.agg(F.max_by("problem", "place").alias("problem"))
    )
    return union_all(
        [deduplicated_df.join(errors_df, "path", "left_anti").drop("place"), errors_df]
    )


def _parse_records(
    stream: BinaryIO, max_bytes_at_once: int = MAX_IN_MEMORY_BYTES
) -> Iterator[tuple]:
    n_bytes = stream.seek(0, os.SEEK_END)
    stream.seek(0)
    return (
        _parse_records_in_memory(stream)
        if n_bytes <= max_bytes_at_once
        else _parse_records_streaming(stream)
    )


def _parse_records_in_memory(stream: BinaryIO) -> Iterator[tuple]:
    try:
        document = _parse_document(stream.read().decode())
    except (ValueError, RecursionError) as error:
        yield None, None, None, None, str(error), None, None
        return
    for study, samples in document.items():
        yield study, None, None, None, None, None, None
        for sample_id, ids in samples.items():
            global_sample_id, clinical_id, *_ = *ids, None, None
            yield study, sample_id, global_sample_id, clinical_id, None, None, None


def _parse_records_streaming(stream: BinaryIO) -> Iterator[tuple]:
    position = 0
    try:
        for position, member in enumerate(_iter_members(JsonScanner(stream))):
            yield *member, position
    except (ValueError, RecursionError) as error:
        yield None, None, None, None, str(error), None, position + 1


def _iter_members(scanner: JsonScanner) -> Iterator[tuple]:
    """Yield every study and entry in document order.

    A member's validation error is yielded rather than raised, since a later duplicate key may override it.
    """
    if scanner.peek() != "{":
        raise ValueError(_NO_STUDIES)
    for study_no, study in enumerate(scanner.keys()):
        if _SURROGATE_PATTERN.search(study):
            raise ValueError(_LONE_SURROGATE_MESSAGE)
        if scanner.peek() != "{":
            scanner.value()
            yield study, None, None, None, _NO_STUDIES, study_no
            continue
        yield study, None, None, None, None, study_no
        for sample_id in scanner.keys():
            yield study, *_build_entry(sample_id, scanner.value()), study_no
    if scanner.peek():
        raise ValueError("Extra data")


def _build_entry(sample_id: str, ids: object) -> tuple:
    if _SURROGATE_PATTERN.search(sample_id):
        return None, None, None, _LONE_SURROGATE_MESSAGE
    if not _is_valid_id_list(ids):
        return sample_id, None, None, _NO_IDS
    if _SURROGATE_PATTERN.search("".join(filter(None, ids))):
        return sample_id, None, None, _LONE_SURROGATE_MESSAGE
    return sample_id, *(*ids, None, None)[:2], None


def _is_valid_id_list(ids: object) -> bool:
    return isinstance(ids, list) and all(
        value is None or isinstance(value, str) for value in ids
    )


def _parse_document(text: str) -> dict[str, dict[str, list[str | None]]]:
    document = json.loads(text)
    if not isinstance(document, dict) or not all(
        isinstance(study, dict) for study in document.values()
    ):
        raise ValueError(_NO_STUDIES)
    if not all(
        _is_valid_id_list(ids)
        for samples in document.values()
        for ids in samples.values()
    ):
        raise ValueError(_NO_IDS)
    if "\\ud" in text or "\\uD" in text:
        # An escaped lone surrogate parses but is not valid Unicode; encoding it raises an error.
        json.dumps(document, ensure_ascii=False).encode()
    return document
