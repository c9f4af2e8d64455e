"""Jobs over a folder of corpus tables, one per operator.

Each reads whole tables, applies its operator and returns one row per document,
vector or conversation.  Long results such as texts and token ids are given as
SHA-256 digests, which is enough to compare two runs; call the operators
themselves for the full output.

Jobs with a tokenizer take its file from the folder that the environment variable
``TOKENIZER_DIR`` names; executors need the same folder.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.llm import byte_bpe, chat, embedding_dedup, language_id, license_scan, mixing, ngram_join, packing, quality
from loanflow.llm import substring_dedup, token_counts, vector_codes, whitening
from loanflow.session import shared_dir

#: A quarter of the labelled documents is held out of language training, by checksum of the id.
HELD_OUT_PARTS, HELD_OUT_PART = 4, 2
#: Weights of languages in a mix; all others weigh 1.
LANGUAGE_WEIGHTS = {"lang": {"en": 2.0}}
#: The token after every packed document.
END_OF_DOCUMENT = 1


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_ranks() -> str:
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _hex(text: Column) -> Column:
    return F.sha2(text, 256)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    docs = _documents(spark, root)
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(HELD_OUT_PARTS)) == HELD_OUT_PART, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def conversation_digests(turns: DataFrame, ranks_file: str) -> DataFrame:
    """Format conversations and read them back: one row per conversation with digests of its turns and of the
    text to learn.  Turns are hashed one after the other in batches, so a conversation may be of any length."""
    import hashlib

    parsed = chat.read_turns(chat.format_turns(turns, ranks_file), ranks_file)

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, out = None, {}

        def row() -> pd.DataFrame:
            return pd.DataFrame([{**out, "turns_sha256": out["turns_sha256"].hexdigest(), "loss_sha256": out["loss_sha256"].hexdigest()}])

        for batch in batches:
            for conv, role, text, learned, chars in batch[["conv_id", "role", "text", "learned", "formatted_chars"]].itertuples(index=False):
                if not out or conv != now:
                    if out:
                        yield row()
                    now = conv
                    out = dict(conv_id=conv, n_turns=0, turns_sha256=hashlib.sha256(), loss_chars=0, loss_sha256=hashlib.sha256(), formatted_chars=0)
                out["n_turns"] += 1
                out["turns_sha256"].update(f"{role}\n{text}\n".encode())
                out["loss_chars"] += len(learned)
                out["loss_sha256"].update(learned.encode())
                out["formatted_chars"] += chars
        if out:
            yield row()

    ordered = parsed.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    columns = "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    # As text, a null id stays apart from every other.
    made = ordered.withColumn("conv_id", F.col("conv_id").cast("string")).mapInPandas(digests, columns)
    return made.withColumn("conv_id", F.col("conv_id").cast("long"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document by the pieces and scores of a sentencepiece vocabulary."""
    docs = _documents(spark, root)
    return docs.select("doc_id", token_counts.token_count(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))


def near_identical_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 90 percent of their three-word shingles."""
    return ngram_join.similar_groups(_documents(spark, root), words=3, threshold=90)


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """License and copyright statements of every document.  ``score`` grows from 0 towards 1 with the words in statements."""
    found = license_scan.scan(_documents(spark, root).select("doc_id", "text"))
    base = F.filter("detections", lambda x: x.base)
    starts = F.transform(base, lambda x: x.first_word)
    labels = lambda x: F.array_join(F.array_sort(F.array_distinct(F.transform(x, lambda d: d.label))), ",")
    stated = F.aggregate("detections", F.lit(0).cast("long"), lambda n, x: n + x.n_words)
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("detections")).alias("labels"),
        (1 - F.pow(F.lit(0.5), stated / 3)).alias("score"),
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))


def source_levels() -> dict[str, Column]:
    """Domain, language and source of a document.  A source's domain is one of four, by checksum of its name."""
    return {"domain": F.pmod(F.crc32("source"), F.lit(4)), "lang": F.col("lang"), "source": F.col("source")}


def training_mix(spark: SparkSession, root: str) -> DataFrame:
    """Documents for half of the corpus's tokens, shared out over domains, languages and sources, in up to four epochs."""
    docs = _documents(spark, root)
    chosen = mixing.mix(docs, source_levels(), LANGUAGE_WEIGHTS, budget_share=0.5)
    return chosen.select("doc_id", "lang", "source", "epoch", mixing.estimated_tokens(F.col("text")).alias("n_tokens"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules and verdict for every document, and a digest of its text without boilerplate lines."""
    found = quality.judge(_documents(spark, root))
    return found.withColumn("kept_sha256", _hex(F.col("kept_text"))).drop("kept_text")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in earlier ones, and a digest of the rest."""
    found = substring_dedup.remove_repeated_passages(_documents(spark, root).select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", _hex(F.col("kept_text")).alias("kept_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to byte-level BPE tokens and decoded again, as digests."""
    coded = byte_bpe.encode_documents(_documents(spark, root).select("doc_id", "text"), bpe_ranks())
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _hex(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _hex(F.col("decoded")).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the eight components of greatest variance, in standard deviations."""
    return whitening.whiten(spark.read.parquet(f"{root}/embeddings.parquet"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, with its squared error and that of all embeddings of its label."""
    import hashlib

    shared_dir(spark)
    coded, codebooks = vector_codes.encode(spark.read.parquet(f"{root}/embeddings.parquet"), keep=["label"])
    coded = coded.checkpoint()
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(x) for book in codebooks for entry in book for x in entry)
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of sequences of up to 2,048 tokens, with a checksum of each piece's tokens."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("byte_bpe_50k.tiktoken")
    pieces = packing.pack(_documents(spark, root), *files, end_id=END_OF_DOCUMENT)
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
