"""Ranked lexical search over a K2-treap of the term-document grid.

Documents are indexed in blocks. In a block's grid, rows are terms, columns are
documents, and a cell holds the impact of a term on a document's score. The grid
is stored as a quadtree: each node keeps which of its quarters hold anything and
how far the greatest impact of each falls below its own, so empty regions take no
space and equal ones little. Frequent terms and short documents come first,
which puts great impacts side by side.

A search follows the row of each term of an item down the tree, all rows at once,
over ranges of documents. The weighted maxima of a range bound the score of every
document in it. Ranges are split best first until no bound reaches the lowest
score among the best documents found, so results are exact.

The score is a whole-number form of BM25; see :func:`search`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.llm.storage import stored, vector_sum
from bazaarlens.llm.wordhash import gather, pieces, runs_of, span_hashes, utf8

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERM = np.zeros(256, bool)
_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLOCK_BYTES = 2 << 20
# Document ranges of an item that are split together.
_BATCH = 32
# Per set of filled quarters: their number, and how many of them come before each quarter.
_FILLED = np.array([m.bit_count() for m in range(16)], np.int64)
_BEFORE = np.array([[(m & ((1 << q) - 1)).bit_count() for q in range(4)] for m in range(16)], np.int64)


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and the position of each row's first term."""
    data, rows = utf8(column)
    begin, stop = runs_of(data, rows, _TERM[data])
    return span_hashes(data, begin, stop, _LOWER), np.searchsorted(begin, rows)


def collection_size(docs: DataFrame, text: str = "text") -> tuple[int, int]:
    """How many documents hold a term, and how many terms they hold with repeats."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = total = 0
        for batch in batches:
            for start, end in pieces(batch.column(0), _BLOCK_BYTES):
                data, rows = utf8(batch.column(0)[start:end])
                sizes = np.diff(np.searchsorted(runs_of(data, rows, _TERM[data])[0], rows))
                documents, total = documents + int(np.count_nonzero(sizes)), total + int(sizes.sum())
        yield pa.RecordBatch.from_pydict({"documents": [documents], "terms": [total]})

    row = docs.select(text).mapInArrow(counted, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    return row[0] or 0, row[1] or 0


def _spread(values: np.ndarray) -> np.ndarray:
    """The bits of each value with a zero between any two."""
    values = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        values = (values | values << np.uint64(shift)) & np.uint64(mask)
    return values


def _treap(row: np.ndarray, column: np.ndarray, impact: np.ndarray, height: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(filled quarters per inner node, fall of each node's maximum below its parent's, greatest impact), from the root down."""
    code = _spread(row) << np.uint64(1) | _spread(column)
    order = np.argsort(code)
    code, most = code[order], impact[order]
    filled, falls = [], []
    for _ in range(height):
        parent = code >> np.uint64(2)
        first = np.flatnonzero(np.r_[True, parent[1:] != parent[:-1]])
        above = np.maximum.reduceat(most, first)
        falls.append(np.repeat(above, np.diff(np.r_[first, len(code)])) - most)
        filled.append(np.bitwise_or.reduceat(np.uint8(1) << (code & np.uint64(3)).astype(np.uint8), first))
        code, most = parent[first], above
    return np.concatenate(filled[::-1]), np.concatenate(falls[::-1]), int(most[0])


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, int]:
    """The index of all documents that hold a term, as a stored table with one row per block, and their number."""
    documents, total = collection_size(docs, text)
    kind = docs.schema[key].dataType.simpleString()

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pieces(batch.column(1), _BLOCK_BYTES):
                words, rows = _terms(batch.column(1)[start:end])
                if not len(words):
                    continue
                sizes = np.diff(rows)
                length = 10 + 90 * sizes * documents // total
                by_length = np.argsort(length + (sizes == 0) * length.max(), kind="stable")[:np.count_nonzero(sizes)]
                place = np.zeros(len(sizes), np.int64)
                place[by_length] = np.arange(len(by_length))
                known, term = np.unique(words, return_inverse=True)
                cell, times = np.unique(term * len(by_length) + np.repeat(place, sizes), return_counts=True)
                term, column = np.divmod(cell, len(by_length))
                held = np.bincount(term, minlength=len(known))
                by_use = np.lexsort((column[np.searchsorted(term, np.arange(len(known)))], -held))
                row = np.empty(len(known), np.int64)
                row[by_use] = np.arange(len(known))
                impact = 1_000_000_000 * times // (1000 * times + 8 * length[by_length][column])
                height = max(1, int(max(len(known), len(by_length)) - 1).bit_length())
                filled, falls, most = _treap(row[term], column, impact, height)
                ids = batch.column(0)[start:end].take(pa.array(by_length))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([height], pa.int32()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                     *[pa.array([x.tobytes()], pa.binary()) for x in (known[by_use], held[by_use].astype(np.int32), filled, falls.astype(np.int32))],
                     pa.array([most])], ["height", "ids", "terms", "held", "filled", "falls", "most"])

    table = docs.select(key, text).mapInArrow(
        indexed, f"height int, ids array<{kind}>, terms binary, held binary, filled binary, falls binary, most long")
    return stored(table, "lexical_index"), documents


class _Block:
    """A block's quadtree, unpacked: per node its filled quarters, first child and greatest impact."""

    def __init__(self, height: int, filled: bytes, falls: bytes, most: int):
        self.height = height
        self.filled = np.frombuffer(filled, np.uint8)
        falls = np.frombuffer(falls, np.int32)
        count = _FILLED[self.filled]
        self.child = 1 + np.cumsum(count) - count
        self.most = np.empty(len(falls) + 1, np.int64)
        self.most[0] = most
        start, end = 0, 1
        for _ in range(height):
            below = int(self.child[end]) if end < len(self.child) else len(self.most)
            self.most[end:below] = np.repeat(self.most[start:end], count[start:end]) - falls[end - 1:below - 1]
            start, end = end, below


class _Best:
    """The best documents per item that a task has met so far."""

    def __init__(self, items: int, k: int):
        self.k, self.floor = k, np.ones(items, np.int64)
        self.item, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids: pa.Array | None = None

    def add(self, item: np.ndarray, score: np.ndarray, ids: pa.Array) -> None:
        self.item, self.score = np.r_[self.item, item], np.r_[self.score, score]
        self.ids = ids if self.ids is None else pa.concat_arrays([self.ids, ids])
        by_id = np.empty(len(self.ids), np.int64)
        by_id[pa.compute.sort_indices(self.ids).to_numpy()] = np.arange(len(self.ids))
        order = np.lexsort((by_id, -self.score, self.item))
        rank = _rank(self.item[order])
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.item, self.score, self.ids = self.item[order], self.score[order], self.ids.take(pa.array(order))
        full = rank == self.k - 1
        self.floor[self.item[full]] = self.score[full]


def _rank(groups: np.ndarray) -> np.ndarray:
    """Each value's place within its run of equal values."""
    first = np.r_[True, groups[1:] != groups[:-1]] if len(groups) else np.zeros(0, bool)
    return np.arange(len(groups)) - np.flatnonzero(first)[np.cumsum(first) - 1]


def _search_block(block: _Block, ids: pa.Array, item: np.ndarray, row: np.ndarray, weight: np.ndarray, best: _Best) -> None:
    """Add to ``best`` the documents of a block; ``item``, ``row``, ``weight`` are the items' terms in it, by item."""
    # A range of documents has some terms; those of range n are path[start[n]:start[n] + size[n]],
    # each with the node its row has reached.
    first = np.flatnonzero(np.r_[True, item[1:] != item[:-1]])
    owner, size = item[first], np.diff(np.r_[first, len(item)])
    path, node = np.arange(len(item)), np.zeros(len(item), np.int64)
    level, column = np.zeros(len(owner), np.int64), np.zeros(len(owner), np.int64)
    bound = np.add.reduceat(weight * block.most[0], first)
    while len(owner):
        order = np.lexsort((-bound, owner))
        split = np.zeros(len(owner), bool)
        split[order[_rank(owner[order]) < _BATCH]] = True
        start = np.cumsum(size) - size
        chosen, rest = np.flatnonzero(split), np.flatnonzero(~split)
        at = gather(np.arange(len(path)), start[chosen], size[chosen])
        of = np.repeat(np.arange(len(chosen)), size[chosen])
        bit = row[path[at]] >> (block.height - 1 - level[chosen][of]) & 1
        filled, child = block.filled[node[at]], block.child[node[at]]
        made = []
        for half in (0, 1):
            quarter = 2 * bit + half
            held = np.flatnonzero(filled >> quarter & 1)
            to = child[held] + _BEFORE[filled[held], quarter[held]]
            begin = np.flatnonzero(np.r_[True, of[held][1:] != of[held][:-1]]) if len(held) else held
            parent = chosen[of[held][begin]]
            reach = np.add.reduceat(weight[path[at[held]]] * block.most[to], begin) if len(held) else held
            made.append((owner[parent], level[parent] + 1, 2 * column[parent] + half, reach,
                         np.diff(np.r_[begin, len(held)]), path[at[held]], to))
        keep = gather(np.arange(len(path)), start[rest], size[rest])
        made.append((owner[rest], level[rest], column[rest], bound[rest], size[rest], path[keep], node[keep]))
        owner, level, column, bound, size, path, node = (np.concatenate(x) for x in zip(*made, strict=True))
        found = (level == block.height) & (bound >= best.floor[owner])
        if found.any():
            best.add(owner[found], bound[found], ids.take(pa.array(column[found])))
        stay = (level < block.height) & (bound >= best.floor[owner])
        inside = np.repeat(stay, size)
        owner, level, column, bound, size, path, node = (
            owner[stay], level[stay], column[stay], bound[stay], size[stay], path[inside], node[inside])


def _holding(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted terms occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for terms, held in zip(*batch.columns, strict=True):
                at, row = _places(vocabulary, np.frombuffer(terms.as_buffer(), np.uint64))
                total[at] += np.frombuffer(held.as_buffer(), np.int32)[row]
        yield pa.RecordBatch.from_pydict({"vector": [total.tobytes()]})

    total = vector_sum(index.select("terms", "held").mapInArrow(counted, "vector binary"), np.int64)
    return np.zeros(len(vocabulary), np.int64) if total is None else total


def _places(vocabulary: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where terms of the sorted ``vocabulary`` stand in it and in ``terms``."""
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    row = np.flatnonzero(vocabulary[at] == terms)
    return at[row], row


def _item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """(key, terms) with the distinct terms of each item that has any; rows with one id are one item."""

    @F.arrow_udf("array<long>")
    def distinct_terms(column: pa.Array) -> pa.Array:
        words, rows = _terms(column)
        return pa.array([np.unique(words[a:b]).view(np.int64) for a, b in zip(rows[:-1], rows[1:], strict=True)], pa.list_(pa.int64()))

    asked = items.filter(F.col(key).isNotNull()).select(F.col(key).alias("item"), distinct_terms(F.col(text)).alias("terms"))
    return (asked.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
            .filter(F.size("terms") > 0))


def search(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id",
           item_text: str = "text", most_terms: int = 1_000_000) -> DataFrame:
    """``item``, rank, ``key``, score: the ``k`` best documents for each item, the best first.

    A document's score is the sum over the item's terms of w * (10**9 * tf div (1000 * tf + 8 * m)),
    with w = floor(1000 * ln((2 * N + 2) / (2 * df + 1))) and m = 10 + 90 * n * N div L: tf occurrences in
    the document, df documents with the term, n terms in the document, N documents and L terms in all.
    Equal scores rank by ascending ``key``. Documents that score 0 are not returned, so items without terms, such
    as null or empty ones, have no rows, and null or empty documents are never found. Repeated documents are ranked each.

    All documents are searched for ``most_terms`` terms of items at a time.
    """
    index, documents = build_index(docs, key, text)
    asked = stored(_item_terms(items, item, item_text), "search_items")
    blocks = max(1, -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // most_terms))
    kinds = items.schema[item].dataType.simpleString(), docs.schema[key].dataType.simpleString()
    schema = f"item {kinds[0]}, id {kinds[1]}, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    for n in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == n).toArrow().combine_chunks()
        if part.num_rows:
            found = found.union(_search(index, documents, part, k, schema))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select(F.col("item").alias(item), "rank", F.col("id").alias(key), "score"))


def _search(index: DataFrame, documents: int, items: pa.Table, k: int, schema: str) -> DataFrame:
    names, lists = items["item"].chunk(0), items["terms"].chunk(0)
    words = lists.flatten().to_numpy().view(np.uint64)
    owner = np.repeat(np.arange(len(names)), lists.value_lengths().to_numpy())
    vocabulary = np.unique(words)
    held = _holding(index, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    term = np.searchsorted(vocabulary, words)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(names), k)
        for batch in batches:
            for height, ids, terms, filled, falls, most in zip(*batch.columns, strict=True):
                row = np.full(len(vocabulary), -1)
                at, place = _places(vocabulary, np.frombuffer(terms.as_buffer(), np.uint64))
                row[at] = place
                there = np.flatnonzero((row[term] >= 0) & (weights[term] > 0))
                if len(there):
                    block = _Block(height.as_py(), filled.as_buffer(), falls.as_buffer(), most.as_py())
                    _search_block(block, ids.values, owner[there], row[term[there]], weights[term[there]], best)
        if best.ids is not None:
            yield pa.RecordBatch.from_arrays([names.take(pa.array(best.item)), best.ids, pa.array(best.score)], ["item", "id", "score"])

    return index.select("height", "ids", "terms", "filled", "falls", "most").mapInArrow(searched, schema)
