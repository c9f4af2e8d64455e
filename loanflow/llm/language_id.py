"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts, up to ``ORDER`` bytes long, with the
bytes that followed each.  A text's code length under a language is the sum, over
its bytes, of the cost of the byte in the longest context the tree knows; a byte
never seen there pays the context's escape probability and is coded in the next
shorter context (method C, no exclusions), at last as one of 256.  The counts are
frozen after training, so a text's result depends on nothing else.  The language
with the shortest code wins.

The trees of all languages are held together: for each context length, the sorted
byte strings seen in any language and a table of their exact costs in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
UNDETERMINED = "und"
#: Training sample: expected documents of each language, and the letters taken from the start of each.
SAMPLE_DOCS, SAMPLE_CHARS = 400, 20_000
#: Bytes scored at once, which bounds the memory of very long texts.
SLICE = 1 << 20
#: A language explains texts of up to so many times the bits a byte of its median text.  Clean texts, also short ones,
#: stay well below; texts in other languages and random letters lie far above.
EXPLAINED = 2.0


def letters(text: Column) -> Column:
    """The lower-cased letters of a text, other characters as single spaces; empty without letters."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+", " "))


def _grams(text: bytes) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it, packed into one number; the byte comes last."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    out = data[ORDER:].copy()
    for back in range(1, ORDER + 1):
        out |= data[ORDER - back : len(data) - back] << np.uint64(8 * back)
    return out


@dataclass
class LanguageModel:
    """``grams[k]``, ``costs[k]``: bytes strings of k context bytes and one more, and the bits that the
    last byte costs in each language; ``contexts[k]``, ``escapes[k]``: contexts and their escape bits."""

    languages: list[str]
    grams: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    @classmethod
    def from_counts(cls, counts: pd.DataFrame) -> LanguageModel:
        """From the columns language, gram (``ORDER`` + 1 bytes) and n."""
        languages = sorted(counts["language"].unique())
        column = np.searchsorted(languages, counts["language"].to_numpy(str)) if languages else np.empty(0, int)
        full, n = counts["gram"].to_numpy(np.int64).astype(np.uint64), counts["n"].to_numpy(np.float64)
        model, shorter = cls(languages, [], [], [], []), None
        for k in range(ORDER + 1):
            grams, row = np.unique(full & np.uint64(256 ** (k + 1) - 1), return_inverse=True)
            seen = np.zeros((len(grams), len(languages)))
            np.add.at(seen, (row, column), n)
            contexts, parent = np.unique(grams >> np.uint64(8), return_inverse=True)
            total, kinds = (np.zeros((len(contexts), len(languages))) for _ in range(2))
            np.add.at(total, parent, seen)
            np.add.at(kinds, parent, seen > 0)
            # A context that a language never saw is skipped at no cost.
            escapes = np.where(total > 0, np.log2(np.maximum(total + kinds, 1)) - np.log2(np.maximum(kinds, 1)), 0.0)
            back = 8.0 if shorter is None else shorter[np.searchsorted(model.grams[-1], grams & np.uint64(256**k - 1))]
            with np.errstate(divide="ignore", invalid="ignore"):
                shorter = np.where(seen > 0, np.log2((total + kinds)[parent]) - np.log2(seen), escapes[parent] + back)
            model.grams.append(grams)
            model.costs.append(shorter)
            model.contexts.append(contexts)
            model.escapes.append(escapes)
        return model

    def _bits(self, grams: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.languages))
        for k in range(ORDER, -1, -1):
            known, key = self.grams[k], grams & np.uint64(256 ** (k + 1) - 1)
            at = np.minimum(np.searchsorted(known, key), len(known) - 1)
            found = known[at] == key
            total += self.costs[k][at[found]].sum(0)
            grams, key = grams[~found], key[~found] >> np.uint64(8)
            if not len(grams):
                return total
            at = np.minimum(np.searchsorted(self.contexts[k], key), len(self.contexts[k]) - 1)
            total += self.escapes[k][at[self.contexts[k][at] == key]].sum(0)
        return total + 8.0 * len(grams)

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits of the text in each language."""
        data = b" " * ORDER + text.encode("utf-8", "replace") + b" "
        return sum(self._bits(_grams(data[i : i + SLICE + ORDER])) for i in range(0, len(data) - ORDER, SLICE))

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, its probability if all are equally likely beforehand, and the bits a byte."""
        if not text or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(bits[best] - bits).sum()), float(bits[best] / len(text.encode("utf-8", "replace")))


def draw_sample(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", docs: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> DataFrame:
    """``(key, language, text)``: the letters of about ``docs`` documents of each language (all, if there are
    fewer), drawn by a hash of ``key``.  Of longer ones the first ``chars`` characters are taken."""
    rows = labelled.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text")).where(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    share = rows.groupBy("language").agg((F.lit(docs) / F.count(F.lit(1))).alias("share"))
    drawn = rows.join(F.broadcast(share), "language").where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    return drawn.select("key", "language", F.rtrim(F.substring(letters(F.col("text")), 1, chars)).alias("text"))


def learn(sample: DataFrame) -> LanguageModel:
    """The model of all rows of a sample."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("language")["text"]:
                grams, n = np.unique(np.concatenate([_grams(b" " * ORDER + x.encode() + b" ") for x in texts]), return_counts=True)
                yield pd.DataFrame({"language": name, "gram": grams.astype(np.int64), "n": n})

    counted = sample.select("language", "text").mapInPandas(count, "language string, gram long, n long")
    return LanguageModel.from_counts(counted.groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas())


def train(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", docs: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn the languages of labelled documents from a sample of them.  Rows without a label or letters teach nothing."""
    return learn(draw_sample(labelled, text, language, key, docs, chars))


def screen(sample: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """The sample without texts that no language explains, and the limits in bits a byte of each language.

    Each half is scored by a model of the other, since a model codes the texts it
    learned from too well.  A limit follows the median of a label's texts, which some
    wrong labels don't move; a language with few texts gets a high one.
    """
    half = F.pmod(F.xxhash64("key", F.lit("half")), F.lit(2))
    first, second = (identify(sample.where(half == h), learn(sample.where(half != h))) for h in (0, 1))
    scored = first.union(second).checkpoint()
    limits = {row.language: EXPLAINED * row.middle for row in scored.groupBy("language").agg(F.median("bits_per_byte").alias("middle")).collect()}
    return scored.where(within(limits, F.col("language"))).select(*sample.columns), limits


def within(limits: dict[str, float], language: Column) -> Column:
    """Whether ``bits_per_byte`` is at most the limit of the language."""
    if not limits:
        return F.lit(False)
    return F.col("bits_per_byte") <= F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))[language]


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents with ``lang_pred``, ``score`` (0 to 1) and ``bits_per_byte``.

    Whole texts are scored.  A null text and one without letters get ``und`` and
    score 0.  Columns of these names are replaced; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, bits_per_byte double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(x) for x in texts], columns=["lang_pred", "score", "bits_per_byte"], index=texts.index)

    # Inlined, texts are scored once; a filter on a plain column of the results would score them again.
    names = {name: f"_{name}" for name in ("lang_pred", "score", "bits_per_byte")}
    found = docs.select("*", F.inline(F.array(scored(letters(F.col(text))))).alias(*names.values()))
    return found.withColumns({name: F.col(made) for name, made in names.items()}).drop(*names.values())
