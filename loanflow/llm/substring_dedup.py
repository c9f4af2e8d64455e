"""Removal of passages that an earlier document already has.

A passage is a window of ``WINDOW`` consecutive words.  Counting every window of a
corpus exactly would shuffle the corpus several times over, so a count-min sketch
goes first.  Each window has an anchor, the least hash among its runs of
``ANCHOR`` words; equal windows have equal anchors, and neighbouring windows mostly
share theirs, so there are about twenty times fewer anchors than windows.  Every
task counts the anchors of its documents in a sketch, the sketches are added up,
and an anchor whose counters all reach two may belong to a repeated window.  The
counters can only be too high, so no repeated window is missed.  The second pass
takes just the windows of such anchors and groups them exactly.

A sketch is kept as its non-zero counters, which makes wide sketches cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.words import mix, sliding_min, window_hashes, word_hashes, word_spans

WINDOW = 50
ANCHOR = 10
#: Rows of the sketch, and counters in a row as a power of two.
DEPTH, WIDTH_BITS = 2, 36


def _anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of each window of a text's words."""
    return sliding_min(window_hashes(words, ANCHOR), WINDOW - ANCHOR + 1) if len(words) >= WINDOW else words[:0]


def _cells(anchors: np.ndarray, row: int) -> np.ndarray:
    """The counter of each anchor in one row of the sketch."""
    counter = mix(anchors + np.uint64(row + 1)) >> np.uint64(64 - WIDTH_BITS)
    return (counter | np.uint64(row << WIDTH_BITS)).astype(np.int64)


def repeated_cells(texts: DataFrame) -> DataFrame:
    """``(cell)``: the counters that the texts' merged sketches bring to two or more; a text counts an anchor once."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            anchors = np.concatenate([np.unique(_anchors(word_hashes(text))) for text in batch["_text"]] or [[]])
            for row in range(DEPTH):
                cells, n = np.unique(_cells(anchors.astype(np.uint64), row), return_counts=True)
                yield pd.DataFrame({"cell": cells, "n": n})

    return texts.select("_text").mapInPandas(sketch, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1").select("cell")


def suspected_anchors(texts: DataFrame) -> DataFrame:
    """``(_id, _content, _suspects)``: for each text, which of its distinct anchors, in order of value, the sketch
    estimates repeated."""

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [np.unique(_anchors(word_hashes(text))) for text in batch.pop("_text")]
            rows = batch.loc[np.repeat(batch.index, [len(x) for x in own])]
            found = np.concatenate(own or [np.empty(0, np.uint64)])
            place = np.concatenate([np.arange(len(x)) for x in own] or [np.empty(0, int)])
            yield rows.assign(anchor=place, **{f"cell{row}": _cells(found, row) for row in range(DEPTH)})

    cells = repeated_cells(texts)
    columns = "".join(f", cell{row} long" for row in range(DEPTH))
    found = texts.mapInPandas(anchors, f"_id long, _content long, anchor int{columns}")
    for row in range(DEPTH):
        found = found.join(cells.withColumnRenamed("cell", f"cell{row}"), f"cell{row}", "left_semi")
    return found.groupBy("_id", "_content").agg(F.collect_set("anchor").alias("_suspects"))


def repeated_windows(texts: DataFrame) -> DataFrame:
    """``(_id, _content, _places)``: for each text, the first words of its windows that also start in a text
    with a smaller ``_id``."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, content, text, suspects in batch[["_id", "_content", "_text", "_suspects"]].itertuples(index=False):
                words = word_hashes(text)
                distinct, anchor = np.unique(_anchors(words), return_inverse=True)
                suspected = np.zeros(len(distinct), bool)
                suspected[suspects] = True
                place = np.flatnonzero(suspected[anchor])
                out.append(pd.DataFrame({"window": window_hashes(words, WINDOW)[place].astype(np.int64), "_id": key, "_content": content, "place": place}))
            if out:
                yield pd.concat(out)

    suspected = texts.join(suspected_anchors(texts), ["_id", "_content"])
    found = suspected.mapInPandas(windows, "window long, _id long, _content long, place int")
    first = found.groupBy("window").agg(F.min("_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Joined by another column than they were grouped by: both sides are then shuffled for the join, and
    # Spark can split a window that very many texts have.
    first = first.select(F.bitwise_not("window").alias("_not_window"), "first")
    later = found.join(first, F.bitwise_not(found["window"]) == F.col("_not_window")).where("_id > first")
    return later.groupBy("_id", "_content").agg(F.collect_set("place").alias("_places"))


def cut(text: bytes | None, places: np.ndarray | None, copied: bool = False) -> tuple[int, int, str]:
    """Number of words, number removed, and the kept words joined by one space.  Of a text that is ``copied`` as a
    whole, every window is removed."""
    starts, ends = word_spans(text or b"")
    if copied and len(starts) >= WINDOW:
        return len(starts), len(starts), ""
    if places is None or not len(places):
        return len(starts), 0, b" ".join((text or b"").split()).decode()
    edges = np.zeros(len(starts) + 1, np.int64)
    edges[places] += 1
    np.add.at(edges, np.asarray(places) + WINDOW, -1)
    kept = np.cumsum(edges[:-1]) == 0
    return len(starts), int((~kept).sum()), b" ".join(text[a:b] for a, b in zip(starts[kept], ends[kept])).decode()


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with ``n_words``, ``n_removed`` and ``kept_text``.

    Each word is removed that lies in a window of ``WINDOW`` words which also
    stands in a document with a smaller ``key``.  All windows are judged on the
    texts as given.  Null texts have no words.  Rows of one key don't remove each
    other's words; documents without a key are neither searched nor cut.  Columns
    of the three names are replaced.

    Of equal texts only the one with the smallest key is searched: it has every
    window of the others, which therefore lose them all.
    """
    place = F.col(key).cast("long").alias("_id"), F.xxhash64(text).alias("_content")
    texts = docs.select(*place, F.col(text).cast("binary").alias("_text")).where("_id IS NOT NULL AND _text IS NOT NULL")
    originals = texts.groupBy("_content").agg(F.min("_id").alias("_id")).select("_id", "_content")
    repeated = repeated_windows(texts.join(originals, ["_id", "_content"], "left_semi"))
    searched = originals.join(repeated, ["_id", "_content"], "left").withColumn("_searched", F.lit(True))

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def kept(texts: pd.Series, places: pd.Series, copied: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut(*row) for row in zip(texts, places, copied)], columns=["n_words", "n_removed", "kept_text"], index=texts.index)

    # The document's own columns travel as one, so that none has the name of another.
    found = docs.select(F.struct("*").alias("_row"), *place).join(searched, ["_id", "_content"], "left")
    copied = F.col("_id").isNotNull() & F.col("_searched").isNull()
    # Inlined, texts are cut once; a filter on a plain column of the results would cut them again.
    found = found.select("_row", F.inline(F.array(kept(F.col("_row").getField(text).cast("binary"), "_places", copied))))
    names = ("n_words", "n_removed", "kept_text")
    return found.select(*(F.col("_row").getField(c).alias(c) for c in docs.columns if c not in names), *names)
