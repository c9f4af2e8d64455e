"""Byte-level BPE encoding and decoding by replaying the merges over a corpus.

A text is cut into pieces by the tokenizer's split pattern, and only the distinct
pieces of a batch are merged.  Short ones are the rows of a table of tokens, and
each step merges the pair of lowest rank in every row at once.  Long ones are laid
side by side as one corpus of bytes, with an inverted index from each mergeable
token pair to the positions where it stands; merges are applied in rank order to
all their positions.  Either way, only the pairs that touch a merged one are looked
up again.  Pieces never influence each other, so the ids are those of encoding
every piece alone.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Only pieces of up to this many characters are merged as rows of a table and remembered, and up to about twice so many
#: of them: those used since the last time that many came together, and those from the time before.  Both bound the
#: memory, at some hundred bytes a piece.
SHORT_PIECE, REMEMBERED = 40, 300_000
#: Texts are cut into pieces together up to so many characters.
TOGETHER = 1_000_000
#: Texts whose tokens a worker gives out at a time.
GIVEN_OUT = 500

SINGLE_BYTES = [bytes([i]) for i in range(256)]
#: The rank of a pair that is no token.
NO_RANK = np.iinfo(np.int32).max


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_pieces(pieces: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """The token ids of each piece, with every merge replayed over all pieces at once."""
    tokens: list[bytes | None] = [None]
    starts = []
    for piece in pieces:
        starts.append(len(tokens))
        if piece in ranks:
            tokens.append(piece)
        else:
            tokens += map(SINGLE_BYTES.__getitem__, piece)
        tokens.append(None)  # pairs don't reach over the end of a piece
    # As arrays, the neighbours of a piece of many megabytes take a quarter of the memory.
    after = array("q", range(1, len(tokens) + 1))
    before = array("q", range(-1, len(tokens) - 1))
    index: dict[int, list[int]] = {}
    rank_of = ranks.get
    for i, (a, b) in enumerate(pairwise(tokens)):
        if a is not None and b is not None and (rank := rank_of(a + b)) is not None:
            if rank in index:
                index[rank].append(i)
            else:
                index[rank] = [i]
    waiting = list(index)
    heapify(waiting)
    while waiting:
        rank = heappop(waiting)
        places = index.pop(rank)
        places.sort()
        lowest = rank
        for done, i in enumerate(places, 1):
            j = after[i]
            if (a := tokens[i]) is None or (b := tokens[j]) is None or rank_of(merged := a + b) != rank:
                continue  # a neighbour was merged meanwhile
            tokens[i], tokens[j] = merged, None
            after[i] = right = after[j]
            before[right] = i
            left = before[i]
            # No pair with the merged token has the rank at hand, as its bytes are longer.
            if (a := tokens[left]) is not None and (touched := rank_of(a + merged)) is not None:
                if touched in index:
                    index[touched].append(left)
                else:
                    index[touched] = [left]
                    heappush(waiting, touched)
                    lowest = min(lowest, touched)
            if (b := tokens[right]) is not None and (touched := rank_of(merged + b)) is not None:
                if touched in index:
                    index[touched].append(i)
                else:
                    index[touched] = [i]
                    heappush(waiting, touched)
                    lowest = min(lowest, touched)
            if lowest < rank:
                # A merge of lower rank came up and goes first.
                if done < len(places):
                    index[rank] = places[done:]
                    heappush(waiting, rank)
                break
    out = []
    for i in starts:
        ids = []
        while (token := tokens[i]) is not None:
            ids.append(ranks[token])
            i = after[i]
        out.append(ids)
    return out


class ShortPieces:
    """Merges many short pieces at once, each as a row of tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        # A byte that is no token of its own may still be part of one; the last number stands for the end of a piece.
        self.unranked = max(ranks.values()) + 1
        self.end = self.unranked + len(SINGLE_BYTES)
        numbers = {byte: self.unranked + i for i, byte in enumerate(SINGLE_BYTES)} | ranks
        merged = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                if (a := numbers.get(token[:cut])) is not None and (b := numbers.get(token[cut:])) is not None:
                    merged[a * (self.end + 1) + b] = rank
        self.pairs = np.array([*sorted(merged), np.iinfo(np.int64).max])
        self.pair_ranks = np.array([*map(merged.get, sorted(merged)), NO_RANK], np.int32)
        self.of_byte = np.array([*map(numbers.get, SINGLE_BYTES), self.end], np.int32)
        self.of_bytes = self.rank(self.of_byte[:, None], self.of_byte)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair of tokens makes."""
        pairs = left.astype(np.int64) * (self.end + 1) + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], NO_RANK)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece, as the bytes of 32-bit integers."""
        out = [b""] * len(pieces)
        of_width = defaultdict(list)
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                out[i] = rank.to_bytes(4, sys.byteorder)
            else:
                of_width[len(piece)].append(i)
        widest = max(of_width, default=0)
        # Every step takes one token from each row, so all rows are equally wide, and narrower pieces join on the way.
        rows = np.empty(0, np.int64)
        tokens, ranks = np.empty((0, widest + 1), np.int32), np.empty((0, widest), np.int32)
        for width in range(widest, 0, -1):
            if new := of_width.get(width):
                text = np.frombuffer(b"".join(map(pieces.__getitem__, new)), np.uint8).reshape(-1, width)
                text = np.pad(text.astype(np.int16), ((0, 0), (0, 1)), constant_values=len(SINGLE_BYTES))
                rows = np.concatenate([rows, new])
                tokens = np.concatenate([tokens, self.of_byte[text]])
                ranks = np.concatenate([ranks, self.of_bytes[text[:, :-1], text[:, 1:]]])
            at = ranks.argmin(1)
            lowest = ranks[np.arange(len(at)), at]
            done = lowest == NO_RANK
            if done.any():
                ids = tokens[done, :-1]
                if ids.max() >= self.unranked:
                    raise KeyError(SINGLE_BYTES[ids.max() - self.unranked])
                data, size = ids.tobytes(), 4 * width
                for i, start in zip(rows[done].tolist(), range(0, len(data), size)):
                    out[i] = data[start : start + size]
                rows, tokens, ranks, at, lowest = (x[~done] for x in (rows, tokens, ranks, at, lowest))
            each, behind = np.arange(len(at)), np.arange(width) > at[:, None]
            tokens = np.where(behind, tokens[:, 1:], tokens[:, :-1])
            tokens[each, at] = lowest
            ranks = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
            # Before the first token comes the end of the row, which merges with nothing.
            ranks[each, at - 1] = self.rank(tokens[each, at - 1], lowest)
            ranks[each, at] = self.rank(lowest, tokens[each, at + 1])
        return out


class Encoder:
    """Encodes texts with one rank file, remembering pieces between batches."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        import regex

        # Python counts the separators U+001C to U+001F as white space; Unicode doesn't.
        self.split = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.ranks = load_ranks(path)
        self.tokens = np.full(max(self.ranks.values()) + 1, None)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.short = ShortPieces(self.ranks)
        # Token ids as the bytes of 32-bit integers.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for a null or empty text."""
        out = []
        groups = np.cumsum([len(text or "") for text in texts]) // TOGETHER
        edges = np.flatnonzero(np.diff(groups, prepend=-1, append=-1)).tolist()
        for begin, end in zip(edges, edges[1:]):
            split = [self.split.findall(text) if text else [] for text in texts[begin:end]]
            if len(self.known) > REMEMBERED:
                self.known, self.older = {}, self.known
            known, older = self.known, self.older
            unknown = set(chain.from_iterable(split)).difference(known)
            known.update((piece, older[piece]) for piece in unknown if piece in older)
            new = [piece for piece in unknown if piece not in known]
            short = [piece for piece in new if len(piece) <= SHORT_PIECE]
            known.update(zip(short, self.short.merge([piece.encode() for piece in short])))
            long = [piece for piece in new if len(piece) > SHORT_PIECE]
            for piece, ids in zip(long, merge_pieces([piece.encode() for piece in long], self.ranks)):
                known[piece] = np.array(ids, np.int32).tobytes()
            out += [np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32) for pieces in split]
            for piece in long:
                del known[piece]
        return out

    def decode(self, token_ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        if token_ids.min(initial=0) < 0:
            raise KeyError(token_ids.min())
        return b"".join(self.tokens[token_ids].tolist())


@lru_cache(maxsize=1)
def _encoder(path: str, pattern: str) -> Encoder:
    """One encoder for all tasks of a worker, which so share the pieces they have seen."""
    return Encoder(path, pattern)


def encode(text: Column, ranks_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids (``array<int>``) of a text column; null and empty texts have none.

    ``ranks_file`` is a path that every executor can open.  No string is treated
    as a special token.
    """

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(ranks_file, pattern)
        for texts in batches:
            yield pd.Series(encoder.encode(texts.tolist()), index=texts.index, dtype=object)

    return ids(text)


def decode(token_ids: Column, ranks_file: str) -> Column:
    """The bytes (``binary``) that a column of token ids stands for; null ids are no bytes."""

    @F.pandas_udf("binary")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(ranks_file, SPLIT_PATTERN)
        for rows in batches:
            yield pd.Series([b"" if ids is None else encoder.decode(ids) for ids in rows], index=rows.index, dtype=object)

    return text(token_ids)


def encode_documents(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """The documents with ``token_ids`` and, decoded from those, ``decoded``.

    Both are made in one step, so a task has one Python worker and ids don't travel
    twice.  Columns of these names are replaced; repeated rows stay.
    """

    @F.pandas_udf("token_ids array<int>, decoded binary")
    def both_ways(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(ranks_file, SPLIT_PATTERN)
        for texts in batches:
            # Results go out bit by bit, so a worker never holds those of a whole batch.
            for start in range(0, len(texts), GIVEN_OUT):
                ids = encoder.encode(texts.iloc[start : start + GIVEN_OUT].tolist())
                yield pd.DataFrame({"token_ids": ids, "decoded": [encoder.decode(x) for x in ids]})

    kept = [c for c in docs.columns if c not in ("token_ids", "decoded")]
    return docs.select(*kept, F.inline(F.array(both_ways(text))))
