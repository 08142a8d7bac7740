"""Token counting with a unigram vocabulary, without materializing the tokens.

An Aho-Corasick automaton finds the pieces that end at each character, and a Viterbi pass tracks two values
per position: the best score and the number of pieces on that path. No lattice or backtracking is needed.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from math import inf

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from samplegate.llm.corpus import text_string
from samplegate.llm.tasks import with_computed_columns

WORD_START = "▁"

# An unknown character scores this much below the lowest-scoring piece, as in SentencePiece and the tokenizers library.
_UNKNOWN_PENALTY = 10.0

_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 32


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their ``scores``. With ``byte_fallback``, an unknown character costs one token per byte."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_model_file(cls, path: str) -> "UnigramVocabulary":
        """Load the pieces and scores from a SentencePiece model of any type. Control and byte pieces match no text."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        return cls(scores, byte_fallback=any(map(model.is_byte, piece_ids)))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the length of each text's highest-scoring segmentation, or 0 for null or empty text.

    Counts match the tokenizers library's unigram model with the Metaspace pre-tokenizer. Each space, and the
    start of the text, begins a word prefixed with ``WORD_START``. Ties go to the segmentation with the longest
    last piece. Without byte fallback, a run of unknown characters counts as one token.

    Each text is counted in full and independently, without a shuffle.
    Null ids, duplicate ids and duplicate rows have no effect on the counts. Other columns pass through, and
    empty input gives empty output.
    """
    if not vocabulary.scores:
        raise ValueError("The vocabulary has no pieces")
    cache = _TokenCountCache(_make_word_token_counter(vocabulary))

    def count_text_tokens(text: str) -> tuple[int]:
        words = (
            text.replace(WORD_START, " ").removeprefix(" ").split(" ") if text else ()
        )
        return (sum(map(cache.__getitem__, words)),)

    return with_computed_columns(
        docs, count_text_tokens, [text_string()], "n_tokens bigint"
    )


def _make_word_token_counter(vocabulary: UnigramVocabulary) -> Callable[[str], int]:
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.scores.items():
        automaton.add_word(piece, (len(piece), float(score)))
    automaton.make_automaton()
    alphabet = frozenset(piece for piece in vocabulary.scores if len(piece) == 1)
    unknown_piece = (1, min(vocabulary.scores.values()) - _UNKNOWN_PENALTY)
    byte_fallback = vocabulary.byte_fallback

    def count_word_tokens(word: str) -> int:
        word = WORD_START + word
        # Matches are ordered by end position, then longest first. Tie-breaking depends on this order.
        matches = automaton.iter(word)
        if not alphabet.issuperset(word):
            unknown_matches = [
                (end, unknown_piece)
                for end, character in enumerate(word)
                if character not in alphabet
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        # Both lists are indexed by a prefix's last character, so the extra entry at -1 is the empty prefix.
        best_scores = [-inf] * len(word) + [0.0]
        n_pieces = [0] * len(best_scores)
        last_unknown = None
        for end, match in matches:
            length, score = match
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                if match is not unknown_piece:
                    n_pieces[end] = n_pieces[end - length] + 1
                else:
                    n_added = (
                        len(word[end].encode())
                        if byte_fallback
                        else int(last_unknown != end - 1)
                    )
                    n_pieces[end], last_unknown = n_pieces[end - 1] + n_added, end
        return n_pieces[len(word) - 1]

    return count_word_tokens


class _TokenCountCache(dict):
    """Per-task cache of token counts for short words. Cleared when full to bound memory use."""

    def __init__(self, count_word: Callable[[str], int]):
        self._count_word = count_word

    def __missing__(self, word: str) -> int:
        count = self._count_word(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[word] = count
        return count
