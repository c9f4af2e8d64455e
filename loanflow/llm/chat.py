"""Chat conversations as token sequences with a loss mask.

Every turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Role and text
are encoded on their own and the three control tokens are spliced in as reserved
ids, so nothing in a text can become a control token.  A control string inside a
text is escaped as well, by a backslash after its ``<``, so that the sequence can
be written out as a string and read back too.

The mask marks the tokens to learn: those of the assistant's texts.  It is the
running sum of +1 where such a text starts and -1 where it ends.

A conversation is kept as one row per turn, so its length has no bound.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.byte_bpe import SPLIT_PATTERN, load_ranks

CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """One backslash more between each ``<`` and ``|`` that only backslashes part."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Template:
    """Formats turns and reads them back with one byte-level BPE rank file."""

    def __init__(self, ranks_file: str):
        import tiktoken

        ranks = load_ranks(ranks_file)
        first = max(ranks.values()) + 1
        self.start, self.sep, self.end = range(first, first + 3)
        specials = dict(zip(CONTROLS, (self.start, self.sep, self.end)))
        self.tokenizer = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=specials)

    def format(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and loss mask of one turn."""
        head = [self.start, *self.tokenizer.encode_ordinary(escape(role)), self.sep]
        body = self.tokenizer.encode_ordinary(escape(text))
        ids = np.array([*head, *body, self.end], np.int32)
        steps = np.zeros(len(ids) + 1, np.int8)
        if role == LEARNED_ROLE:
            steps[len(head)] += 1
            steps[len(head) + len(body)] -= 1
        return ids, np.cumsum(steps[:-1]).astype(bool)

    def parse(self, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
        """Role, text, learned text and length as a string, from one turn's tokens."""
        sep = int(np.flatnonzero(ids == self.sep)[0])
        read = lambda tokens: unescape(self.tokenizer.decode(tokens.tolist()))
        return read(ids[1:sep]), read(ids[sep + 1 : -1]), read(ids[mask]), len(self.tokenizer.decode(ids.tolist()))


@lru_cache(maxsize=2)
def _template(ranks_file: str) -> Template:
    return Template(ranks_file)


def format_turns(turns: DataFrame, ranks_file: str) -> DataFrame:
    """``(conv_id, turn, token_ids, loss_mask)``, one row for each row of ``turns(conv_id, turn, role, text)``.

    A conversation's sequence is that of its rows by turn.  Null roles and texts
    count as empty; repeated rows stay; other columns are dropped.
    """

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        template = _template(ranks_file)
        for batch in batches:
            rows = [template.format(role, text) for role, text in zip(batch.pop("role"), batch.pop("text"))]
            yield batch.assign(token_ids=[ids for ids, _ in rows], loss_mask=[mask for _, mask in rows])

    empty = {name: F.coalesce(F.col(name), F.lit("")) for name in ("role", "text")}
    rows = turns.select("conv_id", "turn", "role", "text").withColumns(empty)
    # Nullable integers arrive in pandas as floats; text keeps them exact.
    rows = rows.withColumns({name: F.col(name).cast("string") for name in ("conv_id", "turn")})
    made = rows.mapInPandas(formatted, "conv_id string, turn string, token_ids array<int>, loss_mask array<boolean>")
    return made.withColumns({name: F.col(name).cast("long") for name in ("conv_id", "turn")})


def read_turns(formatted: DataFrame, ranks_file: str) -> DataFrame:
    """``(conv_id, turn, role, text, learned, formatted_chars)`` read from the rows of ``format_turns``;
    ``learned`` is the text under the loss mask, ``formatted_chars`` the turn's length as a string."""

    @F.pandas_udf("role string, text string, learned string, formatted_chars long")
    def parsed(ids: pd.Series, masks: pd.Series) -> pd.DataFrame:
        template = _template(ranks_file)
        rows = [template.parse(np.asarray(i), np.asarray(m, bool)) for i, m in zip(ids, masks)]
        return pd.DataFrame(rows, columns=["role", "text", "learned", "formatted_chars"], index=ids.index)

    return formatted.withColumn("_turn", parsed("token_ids", "loss_mask")).select("conv_id", "turn", "_turn.*")
