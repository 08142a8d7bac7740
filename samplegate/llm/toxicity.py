"""Toxicity scoring with a weighted lexicon, matched against normalized text by an Aho-Corasick automaton.

Normalization reverses common obfuscations: case, accents, invisible characters, homoglyphs from other scripts,
and digits or symbols substituted for letters. A lexicon is either handwritten or learned (see ``lexicon_learning``).
"""

import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import accumulate
from math import expm1, sqrt

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.llm.corpus import text_string, make_unique_name
from samplegate.llm.tasks import with_computed_columns

# Texts scoring at or above this are classified as toxic.
THRESHOLD = 0.3

# A term ending in this wildcard is matched as a word prefix.
SUFFIX_WILDCARD = "*"

# Harmless English phrases containing words that are otherwise insults.
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "garbage can",
    "garbage collect*",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)

# Maps each Latin letter to the lowercase Cyrillic and Greek letters and the digits that resemble it.
_HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "9",
    "h": "нһ",
    "i": "іιı1",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "ην",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
_HOMOGLYPH_TO_LETTER = {
    homoglyph: letter
    for letter, homoglyphs in _HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}

# Symbols substituted for letters. At the end of a word they are treated as punctuation.
_SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i"}
_SYMBOL_IN_WORD = re.compile(r"[@$!](?=[@$]?[^\W_])")

_ACCENTED_LATIN = range(0xC0, 0x180)

# Smoothing term added to every word count, so that a single word cannot dominate the score of a very short text.
_PADDING_WORDS = 20


@dataclass(frozen=True)
class Lexicon:
    """Words or phrases with their ``weights``, and an allowlist of ``exceptions`` inside which terms are ignored.

    Set ``keeps_accents`` for languages in which accents on Latin letters distinguish words.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = HARMLESS_PHRASES
    keeps_accents: bool = False

    def __post_init__(self):
        if not all(weight >= 0 for weight in self.weights.values()):
            raise ValueError(
                "Weights must not be negative; list harmless phrases as exceptions"
            )


class TextNormalizer(dict):
    """Normalizes text into plain lowercase words, caching the translation of each character."""

    def __init__(self, keeps_accents: bool = False):
        self._keeps_accents = keeps_accents

    def words(self, text: str) -> list[str]:
        substituted = _SYMBOL_IN_WORD.sub(
            lambda match: _SYMBOL_TO_LETTER[match[0]], text
        )
        return unicodedata.normalize("NFC", substituted).translate(self).split()

    def __missing__(self, code_point: int) -> str:
        if self._keeps_accents and code_point in _ACCENTED_LATIN:
            normalized = chr(code_point).lower()
        else:
            normalized = unicodedata.normalize(
                "NFKD", unicodedata.normalize("NFKD", chr(code_point)).casefold()
            )
        base_chars = (
            char
            for char in normalized
            if unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cf")
        )
        self[code_point] = "".join(
            _HOMOGLYPH_TO_LETTER.get(char, char) if char.isalnum() else " "
            for char in base_chars
        )
        return self[code_point]


class LexiconMatcher:
    """Matches all lexicon terms as whole words in normalized text, in a single pass."""

    def __init__(self, lexicon: Lexicon):
        self._folding = TextNormalizer(lexicon.keeps_accents)
        self._automaton = ahocorasick.Automaton()
        phrase_to_term = {term: term for term in lexicon.weights} | dict.fromkeys(
            lexicon.exceptions
        )
        for phrase, term in phrase_to_term.items():
            if words := self._folding.words(phrase):
                pattern = (
                    " "
                    + " ".join(words)
                    + ("" if phrase.endswith(SUFFIX_WILDCARD) else " ")
                )
                self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def densities(self, text: str) -> dict[str, float]:
        """Return each term's count outside exception phrases, divided by the square root of the smoothed word count.

        With the square root, a long text dilutes an isolated match but not a constant rate of matches.
        """
        words = self._folding.words(text)
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        spans = [(end - length, end, term) for end, (length, term) in matches]
        exception_spans = sorted(
            (start, end) for start, end, term in spans if term is None
        )
        exception_starts = [start for start, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        counts = Counter(
            term
            for start, end, term in spans
            if end > max_ends[bisect_right(exception_starts, start)]
        )
        return {
            term: count / sqrt(len(words) + _PADDING_WORDS)
            for term, count in counts.items()
        }


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, output_column: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1, computed as ``1 - exp(-sum(weight * density))`` over the matched terms.

    The score depends only on the text. It is 0 for null or empty text, and for all texts if the lexicon is empty.
    Each text is scored in full and independently, without a shuffle.
    Null ids, duplicate ids and duplicate rows have no effect on the scores. Other columns pass through, and
    empty input gives empty output.
    """
    matcher = LexiconMatcher(lexicon)
    weights = dict(lexicon.weights)

    def score_text(text: str) -> tuple[float]:
        return (
            abs(
                expm1(
                    -sum(
                        weights[term] * density
                        for term, density in matcher.densities(text).items()
                    )
                )
            ),
        )

    return with_computed_columns(
        docs, score_text, [text_string()], f"{output_column} double"
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    score_column = make_unique_name(docs.columns, "score")
    return (
        score_toxicity(docs, lexicon, score_column)
        .where(F.col(score_column) < threshold)
        .drop(score_column)
    )
