"""Access to individual files on the shared file system, from the driver or inside tasks.

Spark's readers skip empty files and empty folders, and its writers cannot set a file name.
Manifest processing needs all three: an empty upload is a validation finding, an empty folder
enables a study, and a published file is identified by its name.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEME_ALIASES = {"s3a": "s3"}

# These segments are valid in object keys, but as folder names they would resolve to a different path.
_SEGMENT_ESCAPES = {
    "": "(empty segment)",
    ".": "(dot segment)",
    "..": "(dot-dot segment)",
}
_SEGMENT_UNESCAPES = {escaped: raw for raw, escaped in _SEGMENT_ESCAPES.items()}

_TEMP_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.draft")
_BUFFER_BYTES = 1 << 16


class Folder:
    """A folder at any location Spark can address. Paths are relative to the folder and cannot escape it."""

    def __init__(self, spark: SparkSession, location: str):
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        uri = (
            path.getFileSystem(spark._jsc.hadoopConfiguration())
            .makeQualified(path)
            .toUri()
        )
        scheme = uri.getScheme()
        self._files, self._base = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEME_ALIASES.get(scheme, scheme)}://{uri.getAuthority() or ''}{quote(uri.getPath())}"
        )

    def exists(self, path: str = "") -> bool:
        return (
            self._files.get_file_info(self._locate(path)).type != fs.FileType.NotFound
        )

    def file_size(self, path: str = "") -> int | None:
        """Return the size in bytes, or None if ``path`` is not a file."""
        return self._files.get_file_info(self._locate(path)).size

    def list(
        self, path: str = "", recursive: bool = False
    ) -> Iterator[tuple[str, int | None]]:
        """Yield the path and size of each entry under ``path``. Folder paths end in ``/``.

        Temporary files, which a lost executor may have left behind, are skipped.
        """
        for info in self._files.get_file_info(
            fs.FileSelector(self._locate(path), recursive=recursive)
        ):
            if _TEMP_FILE_PATTERN.fullmatch(info.base_name):
                continue
            segments = info.path[len(self._base) + 1 :].split("/")
            relative_path = "/".join(
                _SEGMENT_UNESCAPES.get(segment, segment) for segment in segments
            )
            yield (
                (relative_path, info.size)
                if info.is_file
                else (f"{relative_path}/", None)
            )

    def open(self, path: str) -> pa.NativeFile:
        return self._files.open_input_file(self._locate(path))

    def make_folder(self, path: str = "") -> None:
        self._files.create_dir(self._locate(path))

    def make_folder_of(self, path: str) -> None:
        self.make_folder(path[: path.rfind("/") + 1])

    @contextmanager
    def writing(self, path: str, may_replace: bool = False) -> Iterator[pa.NativeFile]:
        """Write a file atomically into an existing folder.

        Data goes to a hidden, uniquely named temporary file that is renamed once complete, so retried
        and speculative task attempts cannot interfere with each other. Unless ``may_replace`` is set, an
        existing file must be byte-identical (as one from an earlier attempt is), or ``FileExistsError`` is raised.
        """
        target_path = self._locate(path)
        temp_path = f"{target_path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
        stream = self._files.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        )
        try:
            with stream:
                yield stream
            if (
                not may_replace
                and self.exists(path)
                and self._digest(target_path) != self._digest(temp_path)
            ):
                raise FileExistsError(f"Another file has taken the name {target_path}")
            self._files.move(temp_path, target_path)
        except BaseException:
            self._files.delete_file(temp_path)
            raise

    def _digest(self, full_path: str) -> bytes:
        with self._files.open_input_file(full_path) as stream:
            return hashlib.file_digest(stream, "sha256").digest()

    def _locate(self, path: str) -> str:
        segments = path.removesuffix("/").split("/") if path else []
        return "/".join(
            [
                self._base,
                *(_SEGMENT_ESCAPES.get(segment, segment) for segment in segments),
            ]
        )


def require_input_exists(spark: SparkSession, location: str) -> None:
    if not Folder(spark, location).exists():
        raise FileNotFoundError(f"Nothing to read at {location}")
