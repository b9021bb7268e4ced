"""Quality selection by importance resampling.

Two generative models of hashed word n-grams are counted: one over target text
(documents labelled good), one over all raw text. The log ratio of the two,
averaged over a document's n-grams, says how much more likely the document is
as target text. Gumbel noise is added and the documents with the highest keys
are taken, which draws a sample without replacement in proportion to the
ratios. The noise comes from the document id, so a document always gets the
same key.

The models hold a fixed number of slots. The target model is fitted on a
bounded sample of labelled documents; the raw model counts every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.storage import stored, vector_sum
from bazaarlens.llm.wordhash import follow, mix, pieces, word_hashes

SLOTS = 10_000


@dataclass
class QualityModel:
    """``log_ratio``: per slot, log of target share over raw share. ``cutoff``:
    the ratio that all but a few good documents reach."""

    log_ratio: np.ndarray
    cutoff: float = 0.0


def _slots(column: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each row's single words and word pairs, and where each row's begin.

    A word that repeats the one before counts as a ditto mark, so that runs of
    any repeated word look alike.
    """
    words, rows = word_hashes(column)
    if not len(words):
        return np.zeros(0, np.int64), rows
    first = np.zeros(len(words) + 1, bool)
    first[rows] = True
    ditto = np.r_[False, words[1:] == words[:-1]] & ~first[:-1]
    words = np.where(ditto, np.uint64(1), words)
    after = np.where(first[1:], np.uint64(0), np.r_[words[1:], np.uint64(0)])
    both = np.stack([mix(words), follow(words, after)], axis=1).ravel()
    return (both % np.uint64(slots)).astype(np.int64), rows * 2


def fit(docs: DataFrame, is_target: Column, slots: int = SLOTS, text: str = "text") -> QualityModel:
    """Count both models in one pass; ``is_target`` marks the target documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, slots), np.int64)
        for batch in batches:
            target = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool)
            for start, end in pieces(batch.column(0)):
                found, rows = _slots(batch.column(0)[start:end], slots)
                total[0] += np.bincount(found, minlength=slots)
                total[1] += np.bincount(found[np.repeat(target[start:end], np.diff(rows))], minlength=slots)
        yield pa.RecordBatch.from_pydict({"vector": [total.tobytes()]})

    marked = docs.select(F.col(text).alias("text"), F.coalesce(is_target, F.lit(False)).alias("target"))
    total = vector_sum(marked.mapInArrow(counted, "vector binary"), np.int64)
    raw, target = (np.zeros((2, slots)) if total is None else total.reshape(2, slots)).astype(float)
    raw = (raw + 1) / (raw.sum() + slots)
    # Few target n-grams leave the target model close to the raw one.
    target = (target + slots * raw) / (target.sum() + slots)
    return QualityModel(np.log(target / raw))


def log_ratio(model: QualityModel, text: str = "text") -> Column:
    """Mean log ratio over a text's n-grams; 0 for a null text or one without words."""
    table = model.log_ratio

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for start, end in pieces(column):
            found, rows = _slots(column[start:end], len(table))
            total = np.r_[0.0, np.cumsum(table[found])]
            parts.append((total[rows[1:]] - total[rows[:-1]]) / np.maximum(1, np.diff(rows)))
        return pa.array(np.concatenate(parts), pa.float64())

    # Taken as not repeatable, or Spark would score again for a filter on the result.
    return scored.asNondeterministic()(F.col(text))


def gumbel(key: str) -> Column:
    """Standard Gumbel noise that depends on the value of ``key`` alone."""
    uniform = (F.pmod(F.xxhash64(F.col(key), F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value: ranges are counted and narrowed until one value is left."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    bins = 4096
    while low < high:
        width = (high - low) / bins
        cell = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        found = (values.filter(F.col(column).between(low, high)).groupBy(cell.alias("cell"))
                 .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                 .orderBy(F.desc("cell")).collect())
        for row in found:
            if k <= row.n:
                low, high = row.low, row.high
                break
            k -= row.n
    return low


def select(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", good: str = "quality",
           most_labelled: int = 20_000, lose: float = 0.002, temperature: float = 0.002) -> DataFrame:
    """``docs`` with ``log_weight``, ``sample_key`` and ``kept``.

    Half of at most ``most_labelled`` good documents fit the target model. The
    other half set how many documents are drawn: as many as score at least what
    all but the share ``lose`` of them score. ``temperature`` is the weight of
    the noise; at 0 the sample is the best-scoring documents.

    Empty and null texts score 0. Rows that are alike in id and text share one
    decision, as do ties at the last place. Without labels all rows stay.
    """
    chosen = (labels.filter((F.col(good) == 1) & F.col(key).isNotNull()).select(F.col(key).alias("_labelled"))
              .distinct().orderBy(F.xxhash64("_labelled"), "_labelled").limit(most_labelled))
    chosen = stored(chosen.withColumn("_fit", F.pmod(F.xxhash64(F.lit("half"), "_labelled"), F.lit(2)) == 0), "labelled")
    marked = docs.select(key, text).join(F.broadcast(chosen), F.col(key) == F.col("_labelled"), "left")
    model = fit(marked, F.col("_fit"), text=text)
    weight = log_ratio(model, text)
    sample_key = F.col("log_weight") + temperature * gumbel(key)
    scored = docs.drop("log_weight", "sample_key", "kept").withColumn("log_weight", weight).withColumn("sample_key", sample_key)
    keys = stored(scored.select(key, "log_weight", "sample_key"), "quality_keys")
    held = keys.join(F.broadcast(chosen.filter("not _fit")), F.col(key) == F.col("_labelled"))
    cutoff = held.agg(F.percentile("log_weight", F.lit(lose))).first()[0]
    drawn = 0 if cutoff is None else keys.filter(F.col("log_weight") >= cutoff).count()
    last = kth_largest(keys, "sample_key", drawn) if drawn else float("-inf")
    return scored.withColumn("kept", F.col("sample_key") >= last)
