"""Benchmark decontamination by latent semantic retrieval.

Benchmark items are cut into passages of a fixed number of words and weighted
by TF-IDF, with word frequencies counted over all documents. A randomised SVD,
whose matrix products run as Spark jobs, gives the space the passages span.
Windows of every document are compared with the passages in that space. A
window whose words can't reach the cosine limit in any direction is passed over
by its norms alone. The space has fewer dimensions than a large benchmark has
passages, and common words weigh little in it, so a copy can lie far from its
item there. Items are therefore also looked up by their rarest words, of which
every repetition holds a known number. Candidates of both searches are then
read in full: the longest common subsequence of words must cover most of the
item, or, for a paraphrase, a good part of it together with its answer. Letter
case and punctuation don't count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.storage import stored, vector_sum
from bazaarlens.llm.wordhash import distinct, follow, gather, pieces, word_hashes

SLOTS = 1 << 16
WINDOW = 32


@dataclass
class Space:
    """``idf`` per word slot; ``row`` of a slot in ``basis``, the last row for words no item has."""

    idf: np.ndarray
    row: np.ndarray
    basis: np.ndarray

    def vectors(self, slots: np.ndarray) -> np.ndarray:
        """Latent vectors of passages given as rows of slots, -1 for no word; of length 1 at most."""
        weight = np.where(slots >= 0, self.idf[slots], 0).astype(np.float32)
        return self.sums(slots) / np.maximum(np.sqrt((weight ** 2).sum(axis=1, keepdims=True)), 1e-9)

    def sums(self, slots: np.ndarray) -> np.ndarray:
        """The same vectors before they are scaled; those of parts add up to that of the whole."""
        weight = np.where(slots >= 0, self.idf[slots], 0).astype(np.float32)
        row = np.where(slots >= 0, self.row[slots], len(self.basis) - 1)
        out = np.empty((len(slots), self.basis.shape[1]), np.float32)
        for at in range(0, len(slots), 64):  # as many as the processor's cache holds
            np.einsum("pw,pwr->pr", weight[at:at + 64], self.basis[row[at:at + 64]], out=out[at:at + 64])
        return out

    def window_vectors(self, slots: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Latent vectors of half-overlapping windows of the norms ``size``; a half that two share is summed once."""
        second = starts + WINDOW // 2
        more = second < ends
        halves, at = np.unique(np.r_[starts, second[more]], return_index=True)
        sums = self.sums(_passages(slots, halves, np.r_[ends, ends[more]][at], WINDOW // 2))
        found = sums[np.searchsorted(halves, starts)]
        found[more] += sums[np.searchsorted(halves, second[more])]
        return found / np.maximum(size, 1e-9).astype(np.float32)[:, None]


@dataclass
class Seeds:
    """Rare words of the items: ``least`` of an item's seeds stand in every text that repeats it.

    ``words`` are sorted, and ``slots`` tells which word slots have any; those of place n belong to ``items[starts[n]:starts[n] + sizes[n]]``.
    ``pairs`` are the sorted marks of every item with each of its words, ``times`` how often it has them.
    """

    words: np.ndarray
    slots: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    least: np.ndarray
    lengths: np.ndarray
    shared: np.ndarray
    pairs: np.ndarray
    times: np.ndarray

    def places(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, item) wherever the text around holds enough of an item's seeds, and of all its words."""
        if not len(self.words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        hits = np.flatnonzero(self.slots[_slots(words)])
        at = np.minimum(np.searchsorted(self.words, words[hits]), len(self.words) - 1)
        same = self.words[at] == words[hits]
        hits, at = hits[same], at[same]
        sizes = self.sizes[at]
        item = gather(self.items, self.starts[at], sizes)
        item, place = np.divmod(np.sort(item * len(words) + np.repeat(hits, sizes)), len(words))
        last = np.arange(len(item)) + self.least[item] - 1
        end = np.minimum(place + WINDOW + self.lengths[item], rows[np.searchsorted(rows, place, "right")])
        enough = last < len(item)
        last = np.where(enough, last, 0)
        enough &= (item[last] == item) & (place[last] < end)
        place, item = place[enough], item[enough]
        # What a place finds, the first place of the same window finds too: it is compared with as much text around.
        cell = item * (len(words) // WINDOW + 1) + place // WINDOW
        first = np.r_[True, cell[1:] != cell[:-1]] if len(cell) else np.zeros(0, bool)
        place, item = place[first], item[first]
        rows_at_once = max(1, (1 << 19) // (WINDOW + 2 * int(self.lengths.max())))
        full = [self._full(words, place[n:n + rows_at_once], item[n:n + rows_at_once]) for n in range(0, len(place), rows_at_once)]
        full = np.concatenate([np.zeros(0, bool), *full])
        return place[full], item[full]

    def _full(self, words: np.ndarray, place: np.ndarray, item: np.ndarray) -> np.ndarray:
        size = self.lengths[item][:, None]
        step = np.arange(-size.max(), WINDOW + size.max())
        at = place[:, None] + step
        near, column = np.nonzero((step >= -size) & (step < WINDOW + size) & (at >= 0) & (at < len(words)))
        pair = _pairs(words[at[near, column]], item[near])
        known = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        held = self.pairs[known] == pair
        there = distinct(near[held] * len(self.pairs) + known[held])
        return np.bincount(there // len(self.pairs), self.times[there % len(self.pairs)], len(place)) >= self.shared[item]


def _pairs(words: np.ndarray, items: np.ndarray) -> np.ndarray:
    return follow(items.astype(np.uint64), words)


def _slots(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(SLOTS)).astype(np.int64)


def _windows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Half-overlapping windows over each row's words: first word, and end of the row."""
    sizes = np.diff(rows)
    count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // (WINDOW // 2))), 0)
    step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(rows[:-1], count) + step * (WINDOW // 2), np.repeat(rows[1:], count)


def _passages(slots: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """The slots of windows of ``size`` words, one row each, -1 past a row's end."""
    at = starts[:, None] + np.arange(size)
    return np.where(at < ends[:, None], slots[np.minimum(at, len(slots) - 1)], -1)


def document_frequency(docs: DataFrame, text: str = "text") -> np.ndarray:
    """In how many documents each word slot occurs, counted over all of them."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for start, end in pieces(batch.column(0)):
                words, rows = word_hashes(batch.column(0)[start:end])
                of = np.repeat(np.arange(end - start), np.diff(rows))
                total += np.bincount(distinct(of * SLOTS + _slots(words)) % SLOTS, minlength=SLOTS)
        yield pa.RecordBatch.from_pydict({"vector": [total.tobytes()]})

    total = vector_sum(docs.select(text).mapInArrow(counted, "vector binary"), np.int64)
    return np.zeros(SLOTS, np.int64) if total is None else total


def fit(benchmark: DataFrame, frequency: np.ndarray, documents: int, text: str = "text", rank: int = 256, rounds: int = 2) -> Space:
    """The latent space of the benchmark's passages, of ``rank`` dimensions at most."""
    idf = np.log((1 + documents) / (1 + frequency)) + 0.1
    used = np.flatnonzero(document_frequency(benchmark, text))
    row = np.full(SLOTS, len(used))
    row[used] = np.arange(len(used))
    width = min(rank + 10, max(1, len(used)))
    basis = np.random.default_rng(7).standard_normal((len(used), width), np.float32)
    for left in range(rounds, -1, -1):
        space = Space(idf, row, np.r_[basis, np.zeros((1, width), np.float32)])

        def product(batches: Iterator[pa.RecordBatch], space: Space = space) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(space.basis), width))
            for batch in batches:
                for start, end in pieces(batch.column(0), 1 << 18):
                    words, rows = word_hashes(batch.column(0)[start:end])
                    if len(words):
                        slots = _passages(_slots(words), *_windows(rows))
                        weight = np.where(slots >= 0, space.idf[slots], 0)
                        weight /= np.maximum(np.sqrt((weight ** 2).sum(axis=1, keepdims=True)), 1e-9)
                        onto = space.vectors(slots)
                        np.add.at(total, np.where(slots >= 0, space.row[slots], len(total) - 1).ravel(),
                                  (weight[:, :, None] * onto[:, None, :]).reshape(-1, width))
            yield pa.RecordBatch.from_pydict({"vector": [total[:-1].tobytes()]})

        def turned(total: np.ndarray, basis: np.ndarray = basis, last: bool = not left) -> np.ndarray:
            image = total.reshape(basis.shape)
            if last:  # directions by falling singular value
                return np.ascontiguousarray((basis @ np.linalg.eigh(basis.T @ image)[1])[:, ::-1][:, :rank], np.float32)
            return np.linalg.qr(image)[0].astype(np.float32)

        found = vector_sum(benchmark.select(text).mapInArrow(product, "vector binary"), np.float64, finish=turned) if len(used) else None
        if found is None:
            return space
        basis = found.reshape(len(used), -1)
    return Space(idf, row, np.r_[basis, np.zeros((1, basis.shape[1]), np.float32)])


def _places(item: np.ndarray) -> dict[int, int]:
    """Each word's places in ``item``, one bit per place."""
    places: dict[int, int] = {}
    for n, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << n
    return places


def _common(places: dict[int, int], size: int, words: list[int], least: float) -> int:
    """Length of the longest common subsequence with an item of ``size`` words; 0 if it can't reach ``least``."""
    if sum(places[word].bit_count() for word in places.keys() & set(words)) < least:
        return 0
    full = free = (1 << size) - 1
    for word in words:
        if word not in places:
            continue
        hit = free & places[word]
        free = (free + hit | free - hit) & full
    return size - free.bit_count()


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on, as far as there are so many."""
    runs = words
    for k in range(1, size):
        runs = follow(runs[:-1], words[k:]) if len(words) > k else runs[:0]
    return runs


def _seeds(items: list[np.ndarray], idf: np.ndarray, part: float, least_words: int) -> Seeds:
    """A text that repeats ``part`` of an item lacks the rest at most, so it has some of any larger choice of words."""
    lengths = np.array([len(own) for own in items], np.int64)
    shared = np.maximum(1, np.ceil(part * lengths - 1e-9).astype(np.int64))
    least = np.minimum(3, shared)
    words, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for n in np.flatnonzero(lengths >= least_words).tolist():
        rarest = np.argsort(-idf[_slots(items[n])], kind="stable")[:lengths[n] - shared[n] + least[n]]
        words.append(distinct(items[n][rarest]))
        owners.append(np.full(len(words[-1]), n))
    every, owner = np.concatenate(words), np.concatenate(owners)
    order = np.argsort(every, kind="stable")
    known, starts, sizes = np.unique(every[order], return_index=True, return_counts=True)
    pairs, times = np.unique(_pairs(np.concatenate([words[0], *items]), np.repeat(np.arange(len(items)), lengths)), return_counts=True)
    return Seeds(known, np.isin(np.arange(SLOTS), _slots(known)), starts, sizes, owner[order], least, lengths, shared, pairs, times)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               answer: str | None = None, least_cosine: float = 0.4, whole: float = 0.8, part: float = 0.6,
               least_words: int = 8, block: int = 20_000) -> DataFrame:
    """(``key``, ``item``, cosine, covered, answered) of each document and benchmark item it repeats.

    ``covered`` is the share of the item's words found in order. From ``whole`` on
    the item counts as leaked; from ``part`` on only if its answer is there too:
    two thirds of the words of the column ``answer`` or, without one, of the
    item's three rarest words. Items of fewer than ``least_words`` words count where
    a text holds them whole, word by word, and with their ``answer`` if there is
    one. Null items and those without words never match. The items are searched in
    blocks of ``block``, each against all documents.
    """
    plain = F.lower(F.regexp_replace(text, r"[\p{P}\p{S}]+", ""))
    docs, benchmark = docs.select(key, plain.alias(text)), benchmark.withColumn(text, plain)
    space = fit(benchmark.select(text), document_frequency(docs, text), docs.count(), text)
    asked = benchmark.filter(F.col(text).isNotNull() & F.col(item).isNotNull()).select(
        item, text, F.lower(F.col(answer) if answer else F.lit(None).cast("string")).alias("answer")).distinct()
    blocks = max(1, -(-asked.count() // block))
    kind = benchmark.schema[item].dataType.simpleString()
    found = None
    for n in range(blocks):
        items = asked.filter(F.pmod(F.xxhash64(item, text), F.lit(blocks)) == n).toArrow()
        leaks = _search(docs, items, space, f"{key} {docs.schema[key].dataType.simpleString()}, {item} {kind}",
                        least_cosine, whole, part, least_words)
        found = leaks if found is None else found.union(leaks)
    return found.groupBy(key, item).agg(F.max("cosine").alias("cosine"), F.max("covered").alias("covered"),
                                        F.max("answered").alias("answered"))


def _search(docs: DataFrame, items: pa.Table, space: Space, keys: str, least_cosine: float, whole: float, part: float,
            least_words: int) -> DataFrame:
    items = items.combine_chunks()
    names = items.column(0).to_pylist()
    column = lambda n: items.column(n).chunk(0) if items.num_rows else pa.array([], pa.string())
    words, rows = word_hashes(column(1))
    answers, answer_rows = word_hashes(column(2))
    item_words, item_answers = [], []
    for n in range(len(names)):
        own = words[rows[n]:rows[n + 1]]
        given = answers[answer_rows[n]:answer_rows[n + 1]]
        item_words.append(own)
        item_answers.append(given if len(given) else own[np.argsort(-space.idf[_slots(own)], kind="stable")[:3]])
    starts, ends = _windows(rows)
    owner = np.searchsorted(rows, starts, "right") - 1
    use = np.array([len(w) >= least_words for w in item_words], bool)[owner] if len(owner) else np.zeros(0, bool)
    starts, ends, owner = starts[use], ends[use], owner[use]
    latent = space.vectors(_passages(_slots(words), starts, ends)) if len(starts) else np.zeros((0, space.basis.shape[1]), np.float32)
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    known = space.row < len(space.basis) - 1
    seeds = _seeds(item_words, space.idf, part, least_words)

    short = {size: {} for size in {len(w) for w in item_words if 0 < len(w) < least_words}}
    for n, own in enumerate(item_words):
        if len(own) in short:
            short[len(own)].setdefault(int(_runs(own, len(own))[0]), []).append(n)

    def short_ones(words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
        """(row, item) where a text holds a short item whole."""
        for size, known in short.items():
            runs = _runs(words, size)
            for at in np.flatnonzero(np.isin(runs, np.array(list(known), np.uint64))).tolist():
                doc = int(np.searchsorted(rows, at, "right")) - 1
                if at + size <= rows[doc + 1]:
                    for n in known[int(runs[at])]:
                        asked = answers[answer_rows[n]:answer_rows[n + 1]]
                        if not len(asked) or np.isin(asked, words[rows[doc]:rows[doc + 1]]).mean() >= 2 / 3:
                            yield doc, n

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = lru_cache(maxsize=10_000)(lambda n: _places(item_words[n]))

        def compared(words: list[int], rows: np.ndarray, first: np.ndarray, item: np.ndarray,
                     known: set) -> Iterator[tuple[int, int, int, float, bool]]:
            """(place, row, item, covered, answered) where the text around a word ``first`` repeats its ``item``, unless ``known``."""
            doc, size = np.searchsorted(rows, first, "right") - 1, seeds.lengths[item]
            low, high = np.maximum(rows[doc], first - size), np.minimum(rows[doc + 1], first + WINDOW + size)
            for at, (row, n, size, low, high) in enumerate(zip(*(x.tolist() for x in (doc, item, size, low, high)), strict=True)):
                if (row, n) in known:
                    continue
                region = words[low:high]
                covered = _common(places(n), size, region, part * size - 1e-9) / size
                if covered < part:
                    continue
                answered = bool(np.isin(item_answers[n], np.array(region, np.uint64)).mean() >= 2 / 3)
                if covered >= whole or answered:
                    known.add((row, n))
                    yield at, row, n, covered, answered

        for batch in batches:
            out: list[tuple] = []
            for start, end in pieces(batch.column(1)):
                words, rows = word_hashes(batch.column(1)[start:end])
                out += [(start + doc, n, 1.0, 1.0, True) for doc, n in set(short_ones(words, rows))]
                begin, stop = _windows(rows)
                if not len(begin) or not len(latent):
                    continue
                slots, listed, found = _slots(words), words.tolist(), set()
                weight = space.idf[slots] ** 2
                total, inside = (np.r_[0, np.cumsum(x)] for x in (weight, weight * known[slots]))
                last = np.minimum(begin + WINDOW, stop)
                size = total[last] - total[begin]
                likely = inside[last] - inside[begin] >= least_cosine ** 2 * size
                begin, stop, size = begin[likely], stop[likely], np.sqrt(size[likely])
                for at in range(0, len(begin), 512):
                    near = slice(at, at + 512)
                    vectors = space.window_vectors(slots, begin[near], stop[near], size[near])
                    # The cosine with any passage is at most the vector's own length.
                    window = at + np.flatnonzero((vectors ** 2).sum(axis=1) >= 0.999 * least_cosine ** 2)
                    cosine = (space.vectors(_passages(slots, begin[window], stop[window])) @ latent.T).ravel()
                    close = np.flatnonzero(cosine >= least_cosine)
                    place, passage = np.divmod(close, len(latent))
                    for hit, doc, n, *rest in compared(listed, rows, begin[window[place]], owner[passage], found):
                        out.append((start + doc, n, float(cosine[close[hit]]), *rest))
                first, item = seeds.places(words, rows)
                for hit, doc, n, *rest in compared(listed, rows, first, item, found):
                    window = _passages(slots, first[hit:hit + 1], rows[doc + 1:doc + 2])
                    out.append((start + doc, n, float((space.vectors(window) @ latent[owner == n].T).max()), *rest))
            if out:
                doc, n, cosine, covered, answered = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), pa.array([names[i] for i in n], items.schema.field(0).type),
                     pa.array(cosine), pa.array(covered), pa.array(answered)],
                    [batch.schema.names[0], items.schema.names[0], "cosine", "covered", "answered"])

    return docs.mapInArrow(searched, f"{keys}, cosine double, covered double, answered boolean")


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that repeat a benchmark item."""
    leaked = stored(find_leaks(docs, benchmark, key=key, **options).select(key).distinct(), "leaks")
    return docs.join(leaked, key, "left_anti").select(docs.columns)
