"""Quality rules for documents, with the frequency of lines across documents.

Rules on one text count its words, symbols, repeated lines and repeated word
windows.  Boilerplate is found across documents: a line that many documents of
one host share (menus, notices, footers) is removed, and a document that loses
most of its words that way is rejected.  The verdict is that on the text without them.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: A text fails with fewer words, or with more percent of its words in repeated windows.
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: A line is boilerplate in a host where more documents than this hold it.
MAX_LINE_DOCS = 100
#: A document is rejected if less than this share of its words is left.
MIN_LEFT_SHARE = 0.5


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The text's words, split at ASCII white space."""
    return F.array_remove(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), "")


def repeated_window_words(words: Column, size: int = WINDOW) -> Column:
    """How many words lie in windows of ``size`` words that the text holds more than once."""

    def covered(windows: Column) -> Column:
        """Sort windows by hash, then place; equal neighbours are repeats; add up what their places cover."""
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = lambda s: F.sort_array(
            F.transform(F.filter(s, lambda w, k: (w.h == F.get(s, k - 1).h) | (w.h == F.get(s, k + 1).h)), lambda w: w.i)
        )
        total = F.aggregate(
            _with(placed, repeats),
            F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")),
            lambda t, i: F.struct((t.n + F.least(F.lit(size), i - t.last)).alias("n"), i.alias("last")),
        )
        return total.n

    def hashed(w: Column) -> Column:
        n = F.size(w) - size + 1
        at = F.transform(F.slice(w, 1, F.greatest(n, F.lit(0))), lambda _, i: F.xxhash64(*(F.get(w, i + k) for k in range(size))))
        return _with(at, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))

    return _with(words, hashed)


def text_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``
    and ``base_failed``.  A null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    in_lines = F.filter(F.split(body, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    words = F.transform(words_of(body), lambda w: F.xxhash64(w))
    counted = docs.withColumn(
        "_rules",
        _with(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_window_words(w).cast("long").alias("n_repeat_words"))),
    )
    return counted.withColumns(
        {
            "n_words": F.col("_rules.n_words"),
            "word_chars": F.length(F.translate(body, SPACES, "")).cast("long"),
            "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": _with(in_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": F.col("_rules.n_repeat_words"),
            "base_failed": (F.col("_rules.n_words") < MIN_WORDS) | (100 * F.col("_rules.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("_rules.n_words")),
        }
    ).drop("_rules")


def document_lines(docs: DataFrame, key: str, host: str, text: str = "text") -> DataFrame:
    """``(key, host, content, place, line, words)``: one row per line with a word.

    ``content`` is a hash of the text and ``line`` one of the line, which ignores
    letter case, the width of white space and which digits there are.
    """
    plain = F.translate(F.regexp_replace(F.lower(F.col(text)), "[ \\t\\x0B\\f\\r]+", " "), "123456789", "0" * 9)
    lines = F.transform(F.split(plain, " ?\n ?"), lambda x: F.struct(F.xxhash64(x).alias("line"), F.size(words_of(x)).alias("words")))
    rows = docs.select(F.col(key).alias("key"), F.col(host).alias("host"), F.xxhash64(text).alias("content"), F.posexplode(lines).alias("place", "_line"))
    return rows.select("key", "host", "content", "place", "_line.line", "_line.words").where("words > 0")


def boilerplate_places(lines: DataFrame, max_docs: int = MAX_LINE_DOCS) -> DataFrame:
    """``(key, host, content, places)``: where a document has lines that more than ``max_docs``
    documents of its host hold.  Repeated rows of a document count once; those without a key are told apart by text."""
    document = F.struct("key", F.when(F.col("key").isNull(), F.col("content")))
    common = lines.groupBy("host", "line").agg(F.count_distinct(document).alias("docs")).where(F.col("docs") > max_docs)
    common = common.select(F.col("host").alias("_host"), F.col("line").alias("_line"))
    found = lines.join(common, F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line")))
    # Repeated rows of one document give the same lines again, hence the set.
    return found.groupBy("key", "host", "content").agg(F.collect_set("place").alias("places"))


def without_lines(text: Column, places: Column) -> Column:
    """The text without its lines at ``places``, counted from 0."""

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    return _with(F.split(text, "\n"), rest)


def judge(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text", max_docs: int = MAX_LINE_DOCS) -> DataFrame:
    """``(key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, n_boilerplate_words, kept_text, kept)``,
    one row per document.

    ``kept_text`` is the text without boilerplate lines.  The counts and
    ``base_failed`` describe the text as given.  ``kept`` is false if ``kept_text``
    fails the rules on single texts or has less than ``MIN_LEFT_SHARE`` of the words.
    Null texts count as empty and fail; documents without a host form one host.
    """
    places = boilerplate_places(document_lines(docs, key, host, text), max_docs)
    given = docs.select(F.col(key).alias("_key"), F.col(host).alias("_host"), F.xxhash64(text).alias("_content"), F.col(text).alias("_text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    given = text_rules(given, "_text").withColumnsRenamed({name: f"_given_{name}" for name in counts})
    same = F.col("_key").eqNullSafe(F.col("key")) & F.col("_host").eqNullSafe(F.col("host")) & (F.col("_content") == F.col("content"))
    # Only texts that lose lines are cut and counted again.
    cut = F.col("places").isNotNull()
    rules = text_rules(given.join(places, same, "left").withColumn("_cut_text", F.when(cut, without_lines(F.col("_text"), F.col("places")))), "_cut_text")
    n_given, n_left = F.col("_given_n_words"), F.when(cut, F.col("n_words")).otherwise(F.col("_given_n_words"))
    failed = F.when(cut, F.col("base_failed")).otherwise(F.col("_given_base_failed"))
    return rules.select(
        F.col("_key").alias(key),
        *(F.col(f"_given_{name}").alias(name) for name in counts),
        (n_given - n_left).alias("n_boilerplate_words"),
        F.when(cut, F.col("_cut_text")).otherwise(F.col("_text")).alias("kept_text"),
        (~failed & (n_left >= MIN_LEFT_SHARE * n_given)).alias("kept"),
    )
