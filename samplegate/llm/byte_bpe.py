"""Byte-level BPE encoding and decoding with the tiktoken library and a local vocabulary file.

The vocabulary is read once and serialized with the tasks, so executors need neither the file nor network access.
Token ids are stored as one binary value per row, packed as little-endian unsigned 32-bit integers. Training
code can memory-map this format, and Spark copies it without per-element processing.
"""

import base64
import json
import re
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.llm.corpus import text_string
from samplegate.llm.tasks import with_computed_columns

TOKEN_ID_DTYPE = np.dtype("<u4")

# The GPT-2 pre-tokenization pattern. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A SPLIT_PATTERN match always ends where whitespace begins, and where punctuation follows a letter or digit.
# No earlier match looks ahead past such a boundary, so it is safe to split the text there.
_SAFE_BOUNDARY = re.compile(r"\S(?=[ \t\r\n])|[^\W_](?=[!-/:-@、。，])")

# Unicode whitespace, which unlike Python's definition excludes the separators U+001C to U+001F.
_WHITESPACE_RUN = re.compile(r"[^\S\x1c-\x1f]{2,}")
_MATCH_ALL_PATTERN = r"(?s).+"


class ByteBpe:
    """A byte-level BPE tokenizer. Long texts are passed to tiktoken in chunks of about ``chunk_chars`` characters."""

    def __init__(self, ranks: Mapping[bytes, int], chunk_chars: int = 1 << 15):
        self._ranks = dict(ranks)
        self._chunk_chars = chunk_chars
        self._encodings = {}

    @classmethod
    def from_rank_file(cls, path: str, **options) -> "ByteBpe":
        """Load a ``.tiktoken`` file, in which each line has a Base64-encoded token and its rank."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, **options
        )

    @classmethod
    def from_tokenizer_file(cls, path: str, **options) -> "ByteBpe":
        """Load a GPT-2 style model from a ``tokenizers`` JSON file, to produce the same ids four times as fast.

        Raises ``ValueError`` for a model whose ids would differ. Special tokens are not loaded, so any
        occurrences in the input are encoded as ordinary text.
        """
        tokenizer = json.loads(Path(path).read_bytes())
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        uses_gpt2_split = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            tokenizer["normalizer"]
            or not uses_gpt2_split
            or pre_tokenizer["add_prefix_space"]
            or "merges" not in model
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE model")
        merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
        if merged_tokens != sorted(merged_tokens, key=model["vocab"].get):
            raise ValueError(f"The ids in {path} do not follow the order of its merges")
        char_to_byte = _build_byte_alphabet()
        return cls(
            {
                bytes(map(char_to_byte.get, token)): model["vocab"][token]
                for token in [*char_to_byte, *merged_tokens]
            },
            **options,
        )

    def encode(self, text: str) -> np.ndarray:
        chunks = (
            (chunk, self._encoding(pattern))
            for chunk, pattern in self._cut(text)
            if chunk
        )
        chunk_ids = [
            encoding.encode_to_numpy(chunk, disallowed_special=())
            for chunk, encoding in chunks
        ]
        return (
            np.concatenate(chunk_ids, dtype=TOKEN_ID_DTYPE)
            if chunk_ids
            else np.empty(0, TOKEN_ID_DTYPE)
        )

    def decode(self, ids: np.ndarray) -> bytes:
        return self._encoding(SPLIT_PATTERN).decode_bytes(ids.tolist())

    def _cut(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield chunks that can be encoded independently, each with the pre-tokenization pattern to apply to it."""
        start = 0
        while start < len(text):
            boundary = _SAFE_BOUNDARY.search(text, start + self._chunk_chars)
            chunk = text[start : boundary.end() if boundary else len(text)]
            if len(chunk) <= 2 * self._chunk_chars:
                yield chunk, SPLIT_PATTERN
            else:
                yield from _split_on_whitespace_runs(chunk)
            start += len(chunk)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encodings[pattern]


def encode(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize each text without special tokens, adding the token ``ids`` and their count ``n_tokens``.

    Null or empty text produces no tokens. Each text is encoded independently and in full, without a shuffle.
    Null or duplicate document ids and duplicate rows do not affect the result. Other columns are passed
    through, and empty input produces empty output.
    """

    def encode_text(text: str) -> tuple[bytes, int]:
        ids = tokenizer.encode(text)
        return ids.tobytes(), len(ids)

    return with_computed_columns(
        docs_df, encode_text, [text_string()], "ids binary, n_tokens bigint"
    )


def decode(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column.

    The output is raw bytes because a document segment may start or end inside a multi-byte character. It is
    null if ``ids`` is null, is truncated partway through an id, or contains an out-of-vocabulary id.
    """

    def decode_ids(ids: bytes | None) -> tuple[bytes | None]:
        if ids is None or len(ids) % TOKEN_ID_DTYPE.itemsize:
            return (None,)
        try:
            return (tokenizer.decode(np.frombuffer(ids, TOKEN_ID_DTYPE)),)
        except KeyError:
            return (None,)

    return with_computed_columns(
        encoded_df, decode_ids, [F.col("ids")], "decoded binary"
    )


def _split_on_whitespace_runs(text: str) -> Iterator[tuple[str, str]]:
    """Split out whitespace runs in Python, since a very long run overflows the stack of tiktoken's regex engine."""
    start = 0
    for run in _WHITESPACE_RUN.finditer(text):
        yield text[start : run.start()], SPLIT_PATTERN
        # As in SPLIT_PATTERN, leave the run's last character for the next match, unless the text ends here.
        start = run.end() - (run.end() < len(text))
        yield text[run.start() : start], _MATCH_ALL_PATTERN
    yield text[start:], SPLIT_PATTERN


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary file characters to bytes: visible Latin-1 bytes represent themselves, the rest start at U+0100."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }
