"""Skew-tolerant writer that assembles rows into individually named files."""

import shutil
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.runtime.files import Folder
from samplegate.runtime.scratch import new_intermediate_path, materialize
from samplegate.runtime.tasks import map_records, repartition_for_parallelism


def write_documents(
    documents: DataFrame,
    fragments: DataFrame,
    root: str,
    separator: str = "",
    key: str = "path",
    makes_top_folders: bool = False,
) -> DataFrame:
    """Write one file per row of ``documents``, and return each file's ``path`` and ``n_bytes``.

    Each document has a ``path`` under ``root``, a ``may_replace`` overwrite flag, a header (``opening``) and
    a footer (``closing``). Its body is the ``text`` of its fragments, ordered by ``position`` and joined by
    ``separator``. The string column ``key`` is the join key between ``documents`` and ``fragments``. A path's
    top-level folder must already exist unless ``makes_top_folders`` is set.

    Fragments are range-partitioned, sorted and staged, so a large document is spread across many tasks.
    The task that assembles it only copies one block of bytes from each of those tasks.
    """
    spark = documents.sparkSession
    target = Folder(spark, root)
    staging = Folder(spark, new_intermediate_path(spark, "blocks"))
    staging.make_folder()
    separator_bytes = separator.encode()

    def stage_blocks(records: Iterator[tuple]) -> Iterator[tuple]:
        block_file = uuid.uuid4().hex
        with staging.writing(block_file) as stream:
            for document_key, group in groupby(records, itemgetter(0)):
                _, first_position, text = next(group)
                offset = stream.tell()
                stream.write(text.encode())
                for _, _, text in group:
                    stream.write(separator_bytes + text.encode())
                yield document_key, first_position, block_file, offset, stream.tell() - offset

    def assemble_documents(records: Iterator[tuple]) -> Iterator[tuple]:
        for path, may_replace, header, footer, blocks in records:
            if makes_top_folders or (
                path.count("/") > 1 and target.exists(path[: path.index("/") + 1])
            ):
                target.make_folder_of(path)
            with target.writing(path, may_replace) as stream:
                stream.write(header.encode())
                for index, block in enumerate(blocks or ()):
                    stream.write(separator_bytes if index else b"")
                    with staging.open(block["file"]) as staged_file:
                        shutil.copyfileobj(
                            staged_file.get_stream(block["offset"], block["length"]),
                            stream,
                        )
                stream.write(footer.encode())
                n_bytes = stream.tell()
            yield path, n_bytes

    sort_columns = [key, "position"]
    sorted_df = (
        fragments.select(*sort_columns, "text")
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    position_ddl = f"position {fragments.schema['position'].dataType.simpleString()}"
    staged_df = map_records(
        sorted_df,
        stage_blocks,
        f"{key} string, {position_ddl}, file string, offset bigint, length bigint",
    )
    blocks_df = staged_df.groupBy(key).agg(
        F.sort_array(
            F.collect_list(F.struct("position", "file", "offset", "length"))
        ).alias("blocks")
    )
    file_specs = documents.join(blocks_df, key, "left").select(
        "path", "may_replace", "opening", "closing", "blocks"
    )
    return materialize(
        map_records(
            repartition_for_parallelism(file_specs),
            assemble_documents,
            "path string, n_bytes bigint",
        )
    )
