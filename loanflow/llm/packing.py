"""Packing of documents into training sequences of bounded length, in their order.

The tokens of a task's documents stand one after the other, and dynamic programming
chooses where to cut this stream.  A cut between documents is free, one between
sentences costs as much as a few tokens of padding, and one within a sentence more;
every sequence costs its padding.  The best cost up to a place comes from the best
start among those in reach, which a monotone queue keeps at its front, so the work
grows in proportion to the tokens.  Sequences whose length is a power of two aren't
padded and are tried as well.

Streams are worked off in bounded stretches: what follows the last cut but one goes
on into the next stretch.
"""

from __future__ import annotations

import base64
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What sentences end with.
SENTENCE_ENDS = tuple(x.encode() for x in ".!?\n。！？")
#: Costs in tokens of padding: of a cut after a sentence, of one within a sentence, and of each sequence.
SENTENCE_CUT, INNER_CUT, SEQUENCE = 8, 32, 128
#: Cuts within sentences are tried every so many tokens.
GRID = 64
#: Tokens that are cut at a time, which bounds a task's memory.
STRETCH = 1_000_000
#: The faster tokenizer can't take longer runs of white space.
LONG_SPACE = re.compile(r"\s{5000}")


class Encoder:
    """Token ids of a byte-level BPE vocabulary, given as a ``tokenizers`` file and as the same vocabulary's ranks.

    Both libraries give the same ids; ``tiktoken`` takes a quarter of the time but fails on endless white space."""

    def __init__(self, tokenizer_file: str, ranks_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.any = Tokenizer.from_file(tokenizer_file)
        self.any.encode_special_tokens = True
        self.ends_sentence = np.zeros(max(self.any.get_vocab_size(), max(ranks.values()) + 1), bool)
        self.ends_sentence[[rank for token, rank in ranks.items() if token.endswith(SENTENCE_ENDS)]] = True

    def encode(self, text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return self.any.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str, ranks_file: str) -> Encoder:
    return Encoder(tokenizer_file, ranks_file)


def best_cuts(places: np.ndarray, costs: np.ndarray, limit: int) -> list[int]:
    """The cheapest chain of ``places`` to cut at, from the first to the last, no more than ``limit`` apart.

    Neighbouring places must be in reach of each other; ``limit`` is a power of two."""
    # Starts from which a power of two below the limit leads to a place, for each place in turn.
    ends, starts = [], []
    for length in 2 ** np.arange(limit.bit_length() - 1):
        at = np.searchsorted(places, places - length)
        found = np.flatnonzero(places[at] == places - length)
        ends.append(found)
        starts.append(at[found])
    ends, starts = np.concatenate(ends), np.concatenate(starts)
    order = np.argsort(ends, kind="stable")
    firsts = np.searchsorted(ends[order], np.arange(len(places) + 1)).tolist()
    unpadded, at = starts[order].tolist(), places.tolist()
    best, came, queue = [0], [0], deque([(at[0], 0, 0)])
    for j, cost in enumerate(costs.tolist()[1:], 1):
        place = at[j]
        while queue[0][1] < place - limit:
            queue.popleft()
        # A start's key is its cost plus its place, so padding needs no sum of its own.
        total, _, start = queue[0]
        total += limit - place
        for i in unpadded[firsts[j] : firsts[j + 1]]:
            if best[i] < total:
                total, start = best[i], i
        total += cost + SEQUENCE
        best.append(total)
        came.append(start)
        key = total + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, place, j))
    chain = [len(at) - 1]
    while chain[-1]:
        chain.append(came[chain[-1]])
    return [at[j] for j in reversed(chain)]


def cuts(ids: np.ndarray, document_ends: np.ndarray, ends_sentence: np.ndarray, limit: int, last: bool) -> list[int]:
    """Where to cut a stream of tokens, its start and end included."""
    costs = np.full(len(ids) + 1, -1)
    costs[:: min(GRID, limit)] = INNER_CUT
    if last:
        # The end is short of a full sequence, so it may fall into powers of two.
        costs[-limit:] = INNER_CUT
    costs[1:][ends_sentence[ids]] = SENTENCE_CUT
    costs[document_ends] = 0
    costs[[0, -1]] = 0
    places = np.flatnonzero(costs >= 0)
    return best_cuts(places, costs[places], limit)


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    ranks_file: str,
    end_id: int,
    limit: int = 2048,
    key: str = "doc_id",
    text: str = "text",
    stretch: int = STRETCH,
) -> DataFrame:
    """``(key, start, ids, doc_tokens, sequence_id, offset)``, one row per piece of a document.

    A document is its text's tokens and ``end_id``; a null text counts as empty.  ``ids``
    holds a piece's tokens as little-endian unsigned 32-bit numbers, ``start`` is how many of
    the document's tokens stand before it and ``offset`` how many of its sequence's.
    Sequences hold up to ``limit`` tokens, a power of two, and number the documents in the order
    in which they are read.  Repeated documents are packed as often as they occur; other
    columns are dropped.  Every executor must be able to open both files.
    """
    kind = documents.schema[key].dataType
    slots = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file, ranks_file)
        # Tokens not yet given out, and for each document among them its key, tokens, and tokens before the first of these.
        waiting, docs, size, sequences, key_type = [], [], 0, 0, None

        def give(last: bool) -> pa.RecordBatch:
            nonlocal waiting, docs, size, sequences
            ids = np.concatenate(waiting)
            begins = np.cumsum([0] + [length for _, _, _, length in docs])
            whole = np.array([start + length == tokens for _, tokens, start, length in docs])
            at = np.array(cuts(ids, begins[1:][whole], encode.ends_sentence, limit, last))
            if not last and len(at) > 2:
                at = at[:-1]
            pieces = np.union1d(at, begins[begins < at[-1]])
            of_doc = np.searchsorted(begins, pieces[:-1], "right") - 1
            of_sequence = np.searchsorted(at, pieces[:-1], "right") - 1
            starts = np.array([start for _, _, start, _ in docs], np.int64)
            data = ids[: at[-1]].astype("<u4").tobytes()
            edges = (pieces * 4).astype(np.int32)
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array([x for x, *_ in docs], key_type).take(pa.array(of_doc)),
                    pa.array(starts[of_doc] + pieces[:-1] - begins[of_doc]),
                    pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.tobytes()), pa.py_buffer(data)]),
                    pa.array(np.array([tokens for _, tokens, *_ in docs], np.int64)[of_doc]),
                    pa.array(of_sequence + sequences),
                    pa.array(pieces[:-1] - at[of_sequence]),
                ],
                ["key", "start", "ids", "doc_tokens", "sequence", "offset"],
            )
            rest = [(x, tokens, start + max(at[-1] - begin, 0), length - max(at[-1] - begin, 0)) for (x, tokens, start, length), begin in zip(docs, begins.tolist())]
            docs = [doc for doc in rest if doc[3] > 0]
            waiting, size, sequences = [ids[at[-1] :]], int(len(ids) - at[-1]), sequences + len(at) - 1
            return out

        for batch in batches:
            key_type = batch.column(0).type
            for x, words in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(encode.encode(words.as_py()) + [end_id], np.uint32)
                for start in range(0, len(ids), stretch):
                    part = ids[start : start + stretch]
                    if start and docs:
                        _, tokens, begin, length = docs.pop()
                        docs.append((x, tokens, begin, length + len(part)))
                    else:
                        docs.append((x, len(ids), start, len(part)))
                    waiting.append(part)
                    size += len(part)
                    if size >= stretch:
                        yield give(False)
        if size:
            yield give(True)

    columns = f"key {kind.simpleString()}, start long, ids binary, doc_tokens long, sequence long, offset long"
    # As with ids that Spark numbers itself, the task's number makes those of its sequences unique.
    number = F.shiftleft(F.spark_partition_id().cast("long"), 33) + F.col("sequence")
    return slots.mapInArrow(packed, columns).select(
        F.col("key").alias(key), "start", "ids", "doc_tokens", number.alias("sequence_id"), "offset"
    )
