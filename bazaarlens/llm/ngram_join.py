"""Exact similarity join on word shingles with a count-vector R-tree.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join never builds all pairs:

1. Documents with equal sets become one point.
2. Two sets that link differ in a bounded number of shingles. Hashed into more
   groups than that, they agree in whole groups. Documents that share a group's
   content are gathered into families; links cannot leave a family. Groups that
   only hold shingles of very common passages are left out where others suffice,
   so texts that merely share a passage rarely meet in one.
3. In a family, a document is the point of its shingle counts per group of a
   coarser hashing. Points sorted by family and size fill the leaves of an
   R-tree; a leaf's box is the maximum per coordinate. The sum of coordinate
   minima bounds the overlap of two boxes, and of two points; what survives is
   verified on the sets themselves. Pairs of leaves are separate tasks.
4. A pair already connected by links found before needs no check, so a leaf pair
   returns a forest of links, not all of them. Components follow from those. In a
   family of many leaves, neighbouring leaves are compared first. That connects
   most of a large group of copies; after it, only points outside the family's
   largest component are compared with the other leaves.

Ids are whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.llm.storage import components, stored, vector_sum
from bazaarlens.llm.wordhash import mix, pieces, shingle_sets
from bazaarlens.operators.ranking import running_total

GROUPS = 16
COMMON_SLOTS = 1 << 18
# Contents that a task remembers as shared by several of its documents.
REMEMBERED = 1 << 18
# Shingles whose contents one task brings together.
SORTED_IN_MEMORY = 6_000_000


def size_classes(threshold: int, largest: int = 1 << 40) -> list[tuple[int, int, int, int]]:
    """(largest size, most differences, groups, few) of each class of set sizes.

    A set links only with sets of its own class and the two next to it. Of a
    linked pair whose smaller set is in a class, at least groups - differences
    groups agree. A group of at most ``few`` shingles says little.
    """
    classes, low = [], 1
    while low < largest:
        high = 100 * low // threshold
        apart = (100 - threshold) * high // threshold
        groups = apart + 2 + -(-apart // 8)
        classes.append((high, apart, groups, low // groups // 5))
        low = high + 1
    return classes


def _common_shingles(docs: DataFrame, width: int, text: str) -> np.ndarray:
    """Per slot of hashed shingles, whether it holds far more of them than chance explains."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COMMON_SLOTS, np.int64)
        for batch in batches:
            for start, end in pieces(batch.column(0)):
                for found in shingle_sets(batch.column(0)[start:end], width):
                    np.add.at(total, (found % np.uint64(COMMON_SLOTS)).astype(np.int64), 1)
        yield pa.RecordBatch.from_pydict({"vector": [total.tobytes()]})

    total = vector_sum(docs.select(text).mapInArrow(counted, "vector binary"), np.int64)
    if total is None:
        return np.zeros(COMMON_SLOTS, bool)
    usual = np.median(total)
    return total > usual + 5 * np.sqrt(usual) + 5


def _group_keys(found: np.ndarray, common: np.ndarray, classes: list[tuple[int, int, int, int]],
                highs: np.ndarray) -> list[np.ndarray]:
    """Hashes of the set's group contents, for its own size class and the one below."""
    own = int(np.searchsorted(highs, len(found)))
    keys = []
    rare = ~common[(found % np.uint64(COMMON_SLOTS)).astype(np.int64)]
    for number in range(max(0, own - 1), own + 1):
        _, apart, groups, few = classes[number]
        if not apart or not len(found):
            continue  # such sets only link when equal
        group = ((found >> np.uint64(20)) % np.uint64(groups)).astype(np.int64)
        content = np.zeros(groups, np.uint64)
        np.add.at(content, group, mix(found))
        # What tells is a matter of the content alone, so both sides of a pair agree on it.
        telling = np.bincount(group[rare], minlength=groups) > few
        if np.count_nonzero(telling) <= apart:
            telling[:] = True  # the groups that agree might be among the others
        at = np.flatnonzero(telling).astype(np.uint64)
        keys.append(mix(content[telling] + mix(at + np.uint64(number << 32))))
    return keys


def _signatures(docs: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """(id, n_shingles, same): size of each set and a hash of it."""

    @F.arrow_udf("struct<n_shingles:long,same:long>")
    def signature(column: pa.Array) -> pa.Array:
        sets = [(len(s), int(np.sum(mix(s ^ np.uint64(len(s))), dtype=np.uint64).view(np.int64)))
                for start, end in pieces(column) for s in shingle_sets(column[start:end], width)]
        return pa.StructArray.from_arrays([pa.array([s[n] for s in sets], pa.int64()) for n in (0, 1)], ["n_shingles", "same"])

    return docs.select(F.col(key).alias("id"), signature(F.col(text)).alias("s")).select("id", "s.*")


def _families(docs: DataFrame, width: int, threshold: int, key: str, text: str, shingles: int) -> DataFrame:
    """(id, component) of documents that share a group's content with others; they hold so many ``shingles``."""
    classes = size_classes(threshold)
    highs = np.array([c[0] for c in classes])
    common = _common_shingles(docs, width, text)

    def group_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = SharedContents()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, end in pieces(batch.column(1)):
                keys = [np.concatenate([*_group_keys(found, common, classes, highs), np.zeros(0, np.uint64)])
                        for found in shingle_sets(batch.column(1)[start:end], width)]
                yield shared.combine(np.repeat(ids[start:end], [len(k) for k in keys]), np.concatenate(keys))

    keys = (docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("long"), text)
            .mapInArrow(group_keys, "a long, content long, near long"))
    # There is less than one content per shingle. Tasks of this size sort theirs in memory.
    tasks = -(-shingles // SORTED_IN_MEMORY)
    if tasks > int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        keys = keys.repartition(tasks, "content")
    links = keys.withColumn("b", F.coalesce("near", F.min("a").over(Window.partitionBy("content")))).filter("a != b")
    return components(links.select("a", "b"), "join_families")


def _forest(links: np.ndarray) -> np.ndarray:
    """Links that connect the same ids as ``links`` do, at most one per id."""
    ids, ends = np.unique(links, return_inverse=True)
    ends = ends.reshape(-1, 2)
    root = np.arange(len(ids))
    while True:
        after = root.copy()
        low = root[ends].min(axis=1)
        for side in (0, 1):
            np.minimum.at(after, root[ends[:, side]], low)
            np.minimum.at(after, ends[:, side], low)
        after = after[after]
        if (after == root).all():
            break
        root = after
    linked = np.flatnonzero(root != np.arange(len(ids)))
    return np.stack([ids[linked], ids[root[linked]]], axis=1)


class SharedContents:
    """Combines the documents of a task that share a content before they are shuffled.

    The first of them stands for the content; the others are linked with it at
    once, each by one link however many contents it shares. So a content that very
    many documents share leaves each task as one row, or a few if the task meets
    more shared contents than it remembers.
    """

    def __init__(self):
        self.contents, self.heads = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def combine(self, ids: np.ndarray, contents: np.ndarray) -> pa.RecordBatch:
        """Rows (a, content, null) of documents that stand for a content, and links (a, any number, near)."""
        found, first, which, times = np.unique(contents, return_index=True, return_inverse=True, return_counts=True)
        heads = ids[first]
        at = np.searchsorted(self.contents, found)
        old = np.r_[self.contents, np.uint64(0)][at] == found
        old &= at < len(self.contents)
        heads[old] = self.heads[at[old]]
        links = _forest(np.stack([ids, heads[which]], axis=1)[ids != heads[which]])
        new = ~old & (times > 1)
        keep = slice(None) if len(self.contents) + np.count_nonzero(new) <= REMEMBERED else slice(0)
        contents, known = np.r_[self.contents[keep], found[new]], np.r_[self.heads[keep], heads[new]]
        order = np.argsort(contents)
        self.contents, self.heads = contents[order], known[order]
        # A link's number only spreads the links over tasks.
        spread = mix(links[:, 0].astype(np.uint64) + mix(links[:, 1].astype(np.uint64)))
        stands = np.r_[np.ones(np.count_nonzero(~old), bool), np.zeros(len(links), bool)]
        return pa.RecordBatch.from_pydict({"a": np.r_[heads[~old], links[:, 0]],
                                           "content": np.r_[found[~old], spread].view(np.int64),
                                           "near": pa.array(np.r_[heads[~old], links[:, 1]], mask=stands)})


def _compare(threshold: int):
    """Links between the points of one pair of leaves, as a forest per family."""

    def linked(group: pa.Table) -> pa.Table:
        group = group.sort_by([("family", "ascending"), ("id", "ascending")]).combine_chunks()
        family = group["family"].to_numpy()
        ids, leaf = group["id"].to_numpy(), group["leaf"].to_numpy()
        across = group["low"][0].as_py() != group["high"][0].as_py()
        counts = np.stack([np.frombuffer(x.as_py(), np.int32) for x in group["counts"]])
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in group["shingles"]]
        sizes = np.array([len(s) for s in sets])
        a, b = [], []
        ends = np.r_[np.flatnonzero(np.r_[True, family[1:] != family[:-1]]), len(family)]
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            root = np.arange(end - start)
            for n in range(start + 1, end):
                need = threshold * (sizes[n] + sizes[start:n]) / (100 + threshold) - 1e-9
                near = np.minimum(counts[n], counts[start:n]).sum(axis=1) >= need
                if across:
                    near &= leaf[start:n] != leaf[n]
                near &= root[:n - start] != root[n - start]
                for other in np.flatnonzero(near).tolist():
                    if root[other] == root[n - start]:
                        continue
                    left, right = sets[n], sets[start + other]
                    at = np.searchsorted(left, right)
                    common = int(np.count_nonzero(left[np.minimum(at, len(left) - 1)] == right))
                    if 100 * common >= threshold * (len(left) + len(right) - common):
                        a.append(ids[n])
                        b.append(ids[start + other])
                        root[root == root[other]] = root[n - start]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return linked


def similar_groups(docs: DataFrame, width: int = 5, threshold: int = 80, key: str = "doc_id", text: str = "text",
                   leaf_shingles: int = 200_000) -> DataFrame:
    """Per row of ``docs``: ``key``, n_shingles, component_id (the least id reachable by links).

    Sets link when 100 * intersection >= ``threshold`` * union. Words are lower-cased
    (A-Z). A text with fewer than ``width`` words is one shingle; null texts and
    texts without words have none and link with nothing. Rows that repeat an id
    are one document. A row with a null id is left alone, with a null component_id.
    """
    signatures = stored(_signatures(docs, width, key, text), "join_signatures")
    points = stored(signatures.filter("n_shingles > 0 and id is not null").groupBy("same", "n_shingles")
                    .agg(F.min("id").alias("id")), "join_points")
    shingles = signatures.agg(F.sum("n_shingles")).first()[0] or 0
    families = _families(docs, width, threshold, key, text, shingles)
    members = stored(_leaves(docs, families, points, width, key, text, leaf_shingles), "join_leaves")
    found = _components(members, threshold, leaf_shingles)
    groups = points.join(found, "id", "left").select("same", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return (signatures.select("id", "same", "n_shingles").join(groups, ["same", "n_shingles"], "left")
            .select(F.col("id").alias(key), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def _boxes(members: DataFrame) -> DataFrame:
    """Per leaf and family: the least set size and the greatest count of each group."""
    return members.groupBy("family", "leaf").agg(
        F.min("n").alias("least"), F.array(*[F.max(F.col("groups")[g]) for g in range(GROUPS)]).alias("box"))


def _links(members: DataFrame, boxes: DataFrame, pairs: DataFrame, threshold: int) -> DataFrame:
    """Links (a, b) between the points of those ``pairs`` of leaves (family, low, high) whose boxes allow any."""
    for side in ("low", "high"):
        pairs = pairs.join(boxes.select("family", F.col("leaf").alias(side), F.col("least").alias(f"{side}_least"),
                                        F.col("box").alias(f"{side}_box")), ["family", side])
    overlap = F.aggregate(F.zip_with("low_box", "high_box", lambda a, b: F.least(a, b)), F.lit(0), lambda total, x: total + x)
    pairs = pairs.filter(overlap * (100 + threshold) >= threshold * (F.col("low_least") + F.col("high_least")))
    sides = pairs.select("family", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("leaf"))
    return (members.join(sides, ["family", "leaf"])
            .select("low", "high", "leaf", "family", "id", "counts", "shingles")
            .groupBy("low", "high").applyInArrow(_compare(threshold), "a long, b long"))


def _components(members: DataFrame, threshold: int, leaf_shingles: int) -> DataFrame:
    """(id, component) of all members that have a link."""
    boxes = stored(_boxes(members), "join_boxes")
    beside = boxes.select("family", F.col("leaf").alias("low"), F.explode(F.array("leaf", F.col("leaf") + 1)).alias("high"))
    found = components(_links(members, boxes, beside, threshold), "join_neighbours")
    wide = boxes.groupBy("family").agg((F.max("leaf") - F.min("leaf")).alias("span")).filter("span > 1").select("family")
    if wide.isEmpty():
        return found
    # Points outside the largest component of a wide family move to leaves of their own, numbered below 0.
    wide = members.join(wide, "family", "left_semi")
    placed = (wide.select("id", "family", "n").join(found, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    largest = (placed.groupBy("family", "component").agg(F.count("*").alias("size"))
               .groupBy("family").agg(F.max_by("component", F.struct("size", "component")).alias("largest")))
    others = placed.join(largest, "family").filter("component != largest").select("id", "family", "n")
    others = running_total(others, [], ["family", "n", "id"], "n", "total").select(
        "id", (-1 - F.floor(F.col("total") / leaf_shingles)).alias("own_leaf"))
    moved = stored(wide.join(others, "id", "left").withColumn("leaf", F.coalesce("own_leaf", "leaf")).drop("own_leaf"), "join_others")
    boxes = stored(_boxes(moved), "join_boxes")
    pairs = (boxes.filter("leaf < 0").select("family", F.col("leaf").alias("low"))
             .join(boxes.select("family", F.col("leaf").alias("high")), "family").filter("low <= high"))
    return components(_links(moved, boxes, pairs, threshold).union(found.filter("id != component")), "join_components")


def _leaves(docs: DataFrame, families: DataFrame, points: DataFrame, width: int, key: str, text: str,
            leaf_shingles: int) -> DataFrame:
    """The members of families with their sets, group counts and leaf."""

    @F.arrow_udf("struct<shingles:binary,counts:binary,groups:array<int>>")
    def point(column: pa.Array) -> pa.Array:
        shingles, counts = [], []
        for start, end in pieces(column):
            for found in shingle_sets(column[start:end], width):
                shingles.append(found.tobytes())
                counts.append(np.bincount((found >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=GROUPS).astype(np.int32))
        flat = np.concatenate(counts) if counts else np.zeros(0, np.int32)
        ends = np.arange(len(counts) + 1, dtype=np.int32) * GROUPS
        return pa.StructArray.from_arrays([pa.array(shingles, pa.binary()), pa.array([c.tobytes() for c in counts], pa.binary()),
                                           pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["shingles", "counts", "groups"])

    placed = families.join(points, "id").select("id", F.col("component").alias("family"), F.col("n_shingles").alias("n"))
    placed = running_total(placed, [], ["family", "n", "id"], "n", "total")
    placed = placed.select("id", "family", "n", F.floor(F.col("total") / leaf_shingles).alias("leaf"))
    return (docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(placed, "id").dropDuplicates(["id"])
            .withColumn("p", point(F.col("text"))).select("id", "family", "n", "leaf", "p.*"))


def keep_one(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group: that of the least id."""
    dropped = similar_groups(docs, key=key, **options).filter(F.col(key) != F.col("component_id")).select(key)
    return docs.join(dropped, key, "left_anti").select(docs.columns)
