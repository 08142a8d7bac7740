"""Incremental JSON parser that reads one member at a time and is as strict as ``json.loads``."""

import io
import json
import re
from collections.abc import Iterator
from typing import BinaryIO

_CHARACTERS_PER_READ = 1 << 20

# A number, literal or escape that ends or fails to parse this close to the end of the buffer may just be truncated.
_LOOKAHEAD_CHARS = 16

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")


class JsonScanner:
    """A cursor over a UTF-8 JSON stream. Every method raises ``ValueError`` on unexpected input."""

    def __init__(self, stream: BinaryIO):
        self._reader = io.TextIOWrapper(stream, "utf-8", newline="")
        self._decoder = json.JSONDecoder()
        self._text, self._place = "", 0

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at EOF."""
        while True:
            self._place = _WHITESPACE_PATTERN.match(self._text, self._place).end()
            if self._place < len(self._text) or not self._read_more():
                return self._text[self._place : self._place + 1]

    def keys(self) -> Iterator[str]:
        """Yield the keys of the next object. The caller must consume each value before requesting the next key."""
        self._take("{")
        if self.peek() == "}":
            self._take("}")
            return
        while True:
            if not isinstance(key := self.value(), str):
                raise ValueError("Expecting a key in double quotes")
            self._take(":")
            yield key
            if self._take(",", "}") == "}":
                return

    def value(self) -> object:
        """Parse and return the next complete value."""
        self.peek()
        while True:
            try:
                value, end = self._decoder.raw_decode(self._text, self._place)
            except json.JSONDecodeError as error:
                maybe_truncated = error.pos + _LOOKAHEAD_CHARS > len(
                    self._text
                ) or error.msg.startswith("Unterminated string")
                if not (maybe_truncated and self._read_more()):
                    raise ValueError(
                        f"{error.msg}: {self._text[error.pos : error.pos + _LOOKAHEAD_CHARS]!r}"
                    ) from None
            else:
                if end + _LOOKAHEAD_CHARS <= len(self._text) or not self._read_more():
                    self._place = end
                    return value

    def _take(self, *expected: str) -> str:
        if (character := self.peek()) not in expected:
            raise ValueError(f"Expecting {' or '.join(map(repr, expected))}")
        self._place += 1
        return character

    def _read_more(self) -> bool:
        if chunk := self._reader.read(
            max(_CHARACTERS_PER_READ, len(self._text) - self._place)
        ):
            self._text, self._place = self._text[self._place :] + chunk, 0
        return bool(chunk)
