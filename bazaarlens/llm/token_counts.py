"""Token counts per document, without making the documents' token ids.

The pieces that byte-pair merges leave of a pre-token depend on that pre-token
alone. A slice of documents is therefore reduced to its distinct pre-tokens;
each is counted once, the counts are joined to the documents' pre-tokens by
position, and summed per document. A bounded memo carries counts from slice to
slice. The join stays inside the task: sent through a shuffle, the per-document
frequencies would be about as large as the texts themselves, twice.

A null or empty text has no tokens. Rows and other columns stay as they are; a
column that already has the output's name is replaced.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.byte_vocabulary import pre_tokens, vocabulary
from bazaarlens.llm.wordhash import distinct_spans, pieces

_MEMO = 1_000_000


class Counter:
    """Counts the pieces of pre-tokens, each distinct one once."""

    def __init__(self, content: str):
        import tiktoken
        words = vocabulary(content)
        self.special = words.special
        self.merge = tiktoken.Encoding("counter", pat_str=r"[\s\S]+", mergeable_ranks=words.id_of,
                                       special_tokens={})._core_bpe.encode_single_piece
        self.memo: dict[bytes, int] = {}

    def count(self, column: pa.Array) -> np.ndarray:
        data, starts, rows = pre_tokens(column, list(self.special))
        first, which = distinct_spans(data, starts)
        if len(self.memo) + len(first) > _MEMO:
            self.memo.clear()
        count = np.empty(len(first), np.int64)
        for n, (begin, end) in enumerate(zip(starts[first].tolist(), starts[first + 1].tolist(), strict=True)):
            text = data[begin:end].tobytes()
            known = self.memo.get(text)
            if known is None:
                known = self.memo[text] = 1 if text in self.special else len(self.merge(text))
            count[n] = known
        total = np.r_[0, np.cumsum(count[which])]
        return total[rows[1:]] - total[rows[:-1]]


@lru_cache(maxsize=1)
def counter(content: str) -> Counter:
    return Counter(content)


def count_tokens(docs: DataFrame, vocabulary_content: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text."""

    @F.arrow_udf("long")
    def counted(column: pa.Array) -> pa.Array:
        made = counter(vocabulary_content)
        parts = [made.count(column[start:end]) for start, end in pieces(column)]
        return pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return docs.withColumn(into, counted(F.col(text)))
