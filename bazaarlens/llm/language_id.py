"""Language identification with bit-sliced Bloom filters.

One row of bits per slot holds one bit per language, so a single lookup of an
n-gram returns all languages that contain it. A text's n-grams are looked up,
hits are counted per language, and the counts are corrected for the hits that
the filter gives by chance. The language with the highest share decides.

N-grams are runs of bytes of the lower-cased UTF-8 text framed by spaces, so
that word starts and ends count. A language's filter holds the n-grams that
make up at least ``min_share`` of its training text, hence at most
``1 / min_share`` of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.wordhash import _LOWER, mix, pieces, utf8

WIDTH = 4


@dataclass
class LanguageModel:
    """``rows[slot, word]`` holds the language bits; ``chance`` the share of false hits."""

    languages: list[str]
    rows: np.ndarray
    chance: np.ndarray
    hashes: int


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed byte n-grams of each row in order, and where each row's begin."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    framed = pc.binary_join_element_wise(pa.scalar(b" ", pa.large_binary()), column,
                                         pa.scalar(b" " * (WIDTH - 1), pa.large_binary()),
                                         pa.scalar(b"", pa.large_binary()))
    data, rows = utf8(framed)
    low = _LOWER[data]
    low[low < 65] = 32  # digits, signs and white space are all one border
    grams = np.zeros(max(0, len(low) - WIDTH + 1), np.uint64)
    for k in range(WIDTH):
        grams = grams << np.uint64(8) | low[k:k + len(grams)]
    use = np.ones(len(grams), bool)
    ends = rows[1:]
    for k in range(1, WIDTH):
        use[(ends - k)[(ends - k >= 0) & (ends - k < len(use))]] = False
    use &= grams != np.uint64(int.from_bytes(b" " * WIDTH, "big"))
    return grams[use], np.r_[0, np.cumsum(use)][np.minimum(rows, len(use))]


def _slots(grams: np.ndarray, hashes: int, slots: int) -> list[np.ndarray]:
    return [(mix(grams + np.uint64(k * 0x9E3779B9)) % np.uint64(slots)).astype(np.int64) for k in range(hashes)]


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", most_docs: int = 4_000,
          min_share: float = 2e-5, slots: int = 1 << 19, hashes: int = 3) -> LanguageModel:
    """Learn from rows with a language; of each language about ``most_docs`` at most are
    drawn by a hash of ``key``. Rows without a text or language teach nothing."""
    known = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {row[0]: row[1] for row in known.groupBy(lang).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((slots, 1), np.uint64), np.zeros(0), hashes)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, most_docs / sizes[name]))])
    drawn = F.pmod(F.xxhash64(F.lit("train"), F.col(key)), F.lit(1 << 20)) < share[F.col(lang)] * (1 << 20)
    number = {name: n for n, name in enumerate(languages)}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array([number[x] for x in batch.column(1).to_pylist()], np.int64)
            for start, end in pieces(batch.column(0), 8 << 20):
                grams, rows = _grams(batch.column(0)[start:end])
                of = np.repeat(names[start:end], np.diff(rows))
                for n in np.unique(of).tolist():
                    gram, count = np.unique(grams[of == n], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"language": np.full(len(gram), n),
                                                      "gram": gram.astype(np.int64), "n": count})

    counts = (known.filter(drawn).select(F.col(text), F.col(lang))
              .mapInArrow(counted, "language long, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")).persist())
    total = F.broadcast(counts.groupBy("language").agg(F.sum("n").alias("total")))
    frequent = counts.join(total, "language").filter(F.col("n") >= min_share * F.col("total")).select("language", "gram").toArrow()
    counts.unpersist()
    rows = np.zeros((slots, (len(languages) + 63) // 64), np.uint64)
    of = frequent.column(0).to_numpy()
    grams = frequent.column(1).to_numpy().astype(np.uint64)
    chance = np.zeros(len(languages))
    for n in range(len(languages)):
        word, bit = n // 64, np.uint64(1) << np.uint64(n % 64)
        for at in _slots(grams[of == n], hashes, slots):
            rows[at, word] |= bit
        chance[n] = np.mean(rows[:, word] & bit != 0) ** hashes
    return LanguageModel(languages, rows, chance, hashes)


def predict(model: LanguageModel, text: str = "text") -> Column:
    """(lang_pred, score) of a text. A null text or one without a letter is ``und`` with
    score 0, as is every text if nothing was learned. Ties go to the first language in order."""

    @F.arrow_udf("array<double>")
    def shares(column: pa.Array) -> pa.Array:
        out = []
        for start, end in pieces(column):
            grams, rows = _grams(column[start:end])
            found = None
            for at in _slots(grams, model.hashes, len(model.rows)):
                found = model.rows[at] if found is None else found & model.rows[at]
            size = np.maximum(1, np.diff(rows))
            share = np.zeros((end - start, len(model.languages)))
            for n in range(len(model.languages)):
                hits = np.r_[0, np.cumsum(found[:, n // 64] >> np.uint64(n % 64) & np.uint64(1))]
                part = (hits[rows[1:]] - hits[rows[:-1]].astype(np.float64)) / size
                share[:, n] = np.clip((part - model.chance[n]) / (1 - model.chance[n]), 0, 1)
            out.append(pa.FixedSizeListArray.from_arrays(pa.array(share.ravel()), len(model.languages)).cast(pa.list_(pa.float64())))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.float64()))

    undecided = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return undecided
    share = shares(F.col(text))
    best = F.array_max(share)
    place = F.array_position(share, best).cast("int")
    decided = F.struct(F.element_at(F.array(*map(F.lit, model.languages)), place).alias("lang_pred"), best.alias("score"))
    return F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), decided).otherwise(undecided)
