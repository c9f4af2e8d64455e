"""Token counts of a unigram tokenizer without making the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text; a Viterbi pass
carries, for each position, the best score of a segmentation up to there and how
many pieces it has.  Ties follow the tokenizer: pieces are tried by their start,
and a later one replaces the best so far only if it scores strictly higher.  A
character that no piece covers costs the unknown penalty and counts as its UTF-8
bytes.

White space is written as in the vocabulary: spaces become U+2581, and one
stands before the text.  Where no piece reaches from another character over a
U+2581, texts fall into words that are segmented apart, and each distinct word
is counted once in a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: A task that remembers the counts of more words than this forgets them all before its next texts.
REMEMBERED = 1_000_000


def load_pieces(model_file: str) -> list[tuple[str, float]]:
    """The ordinary pieces and scores of a sentencepiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    return [(model.id_to_piece(i), model.get_score(i)) for i in ids if not special(i)]


class UnigramCounter:
    """Counts the tokens of texts for a vocabulary of pieces and scores."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces)
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if apart else "(?s).+")
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of the best segmentation of one word."""
        ends: list[list[tuple[int, float]]] = [[] for _ in range(len(word) + 1)]
        for last, piece in self.automaton.iter(word):
            ends[last + 1].append(piece)
        scores, counts = [0.0], [0]
        for end in range(1, len(word) + 1):
            best, count, single = None, 0, False
            # The automaton gives the longest piece first, which is the earliest start.
            for length, score in ends[end]:
                total = scores[end - length] + score
                if best is None or total > best:
                    best, count = total, counts[end - length] + 1
                single |= length == 1
            if not single and (best is None or scores[-1] + self.unknown > best):
                best, count = scores[-1] + self.unknown, counts[-1] + len(word[end - 1].encode("utf-8", "replace"))
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a text; 0 for a null or empty one."""
        if not text:
            return 0
        total, known = 0, self.known
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
            if (n := known.get(word)) is None:
                n = known[word] = self.count_word(word)
            total += n
        if len(known) > REMEMBERED:
            known.clear()
        return total


@lru_cache(maxsize=2)
def _counter(model_file: str) -> UnigramCounter:
    return UnigramCounter(load_pieces(model_file))


def token_count(text: Column, model_file: str) -> Column:
    """Tokens (``long``) of whole texts by the pieces and scores of ``model_file``, a path that every
    executor can open.  Null and empty texts have 0."""

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model_file)
        for texts in batches:
            yield texts.map(counter.count, na_action=None).astype("int64")

    return counts(text)
