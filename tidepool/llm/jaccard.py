"""Exact Jaccard join of documents by their word n-grams.

The Jaccard distance is a metric, so documents can be compared by region:

1. Sets are cut into parts by the hash of their n-grams, into more parts than two
   similar sets have differences, so that one part at least is the same in both.
   Parts are the keys of a set. The first document of each key is a pivot; its
   region is all documents that share a key with it.
2. Each document is compared with its nearest pivot, the one with most keys in
   common. Documents within the limit are linked to it, and groups of copies
   become one group each by work in proportion to their members.
3. Only regions that are still in several groups are joined again: large ones
   around a new pivot from outside their largest group, as long as this ties
   many documents, and then exactly, each document outside the largest group
   with all others. The triangle inequality rules partners out without reading
   the sets: for any reference set, the sizes of two documents' overlaps with it
   differ by no more than the documents do.

Joined links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.components import components
from tidepool.llm.marks import marked, marks, slot
from tidepool.llm.store import saved
from tidepool.llm.wordhash import mix, split_words, text_slices, whole_windows, window_hashes

#: Least number of reference sets, which split all n-grams by hash, and n-grams in each at most; a power of two.
REFERENCES, PER_REFERENCE = 64, 8
#: Documents outside a region's largest group, and n-grams in them, that all others are compared with in one task.
PART, PART_SIZE = 256, 1 << 20
#: Least percentage for which sets are cut into parts; sets that may differ more have too few n-grams to fill them.
LEAST_IN_PARTS = 70


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct ``n``-grams of each text, sorted; a text of fewer words is one n-gram, without words none."""
    words = split_words(texts, lower=True)
    hashes, rows = window_hashes(words.hashes, n), words.rows()
    at = np.flatnonzero(whole_windows(words.offsets, n))
    hashes, rows = hashes[at], rows[at]
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    begin = np.searchsorted(rows, np.arange(len(words.offsets)))
    for row, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
        yield window_hashes(words.hashes[a:b], int(b - a)) if 0 < b - a < n else hashes[begin[row] : begin[row + 1]]


def _differences(size: int, other: int, percent: int) -> int:
    """The most n-grams that two similar sets of these sizes do not have in common."""
    return (100 - percent) * (size + other) // (100 + percent)


def part_keys(s: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of the sorted set ``s``; any similar set has one of them at least.

    Sets of about one size, up to a power of two, are cut alike. Small sets are cut a second time like the larger ones
    that they may be similar to. The larger parts are taken, as few unlike sets have them in common: of ``d`` differences
    each can spoil one part, so ``d + 1`` parts are enough. A set that fills fewer is cut again in another way, and so is
    any set similar to it that fills fewer too.
    """
    largest = 100 * len(s) // percent
    if percent < LEAST_IN_PARTS:
        return s[: len(s) + 1 + (-percent * len(s)) // 100]
    found = []
    for level in range(len(s).bit_length(), largest.bit_length() + 1):
        top = (1 << level) - 1
        parts, needed = 2 + 5 * _differences(top, top, percent) // 4, 1 + _differences(len(s), min(top, largest), percent)
        filled, way = 0, 0
        while filled < needed:
            way += 1
            cut = mix(np.array([level << 32 | way], np.uint64))
            part = (mix(s ^ cut) % np.uint64(parts)).astype(np.int64)
            sizes, sums = np.bincount(part, minlength=parts), np.zeros(parts, np.uint64)
            np.add.at(sums, part, s)
            filled = np.count_nonzero(sizes)
            taken = np.argsort(-sizes, kind="stable")[: min(needed, filled)]
            found.append(mix(sums[taken] ^ mix(cut + taken.astype(np.uint64))))
    return np.concatenate(found)


def _set_hash(s: np.ndarray) -> int:
    return int(window_hashes(s, len(s)).view(np.int64)[0])


def _describe(docs: DataFrame, n: int) -> DataFrame:
    """Each document's set: a hash of it, its size, and its overlaps with the reference sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(2)):
                sets, sizes, overlaps = [], [], []
                for s in shingle_sets(batch.column(2)[a:b], n):
                    sizes.append(len(s))
                    sets.append(_set_hash(s) if len(s) else None)
                    references = max(REFERENCES, 1 << (len(s) // PER_REFERENCE).bit_length())
                    shares = np.bincount((s % np.uint64(references)).astype(np.int64), minlength=references)
                    # Counts over 255 stop there, which can only lower the bound.
                    overlaps.append(np.minimum(shares, 255).astype(np.uint8).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [*(c[a:b] for c in batch.columns[:2]), pa.array(sets, pa.int64()), pa.array(sizes, pa.int64()), pa.array(overlaps, pa.binary())],
                    ["doc_id", "content", "node", "size", "overlaps"],
                )

    return docs.mapInArrow(run, "doc_id long, content long, node long, size long, overlaps binary")


def _folded(overlaps: np.ndarray, references: int) -> np.ndarray:
    """Overlaps with fewer ``references``, each of several of the former ones."""
    return overlaps.reshape(*overlaps.shape[:-1], -1, references).sum(axis=-2, dtype=np.int32)


class _Overlaps:
    """Sizes of some sets and their overlaps with the reference sets, of which larger sets have more."""

    def __init__(self, sizes: np.ndarray, overlaps: pa.Array):
        self.sizes, self.rows = sizes, [np.frombuffer(x.as_buffer(), np.uint8) for x in overlaps]
        counts = np.array([len(x) for x in self.rows], int)
        self.alike = {int(k): np.flatnonzero(counts == k) for k in np.unique(counts)}
        self.folded = {(k, k): np.stack([self.rows[i] for i in at]).astype(np.int32) for k, at in self.alike.items()}

    def possible(self, size: int, overlaps: np.ndarray, percent: int) -> np.ndarray:
        """Which of the sets may be similar to one more set."""
        found = []
        for count, at in self.alike.items():
            references = min(count, len(overlaps))
            fits = np.flatnonzero(100 * np.minimum(size, self.sizes[at]) >= percent * np.maximum(size, self.sizes[at]))
            if len(fits):
                if (count, references) not in self.folded:
                    self.folded[count, references] = _folded(self.folded[count, count], references)
                least = np.abs(self.folded[count, references][fits] - _folded(overlaps, references)).sum(axis=1)
                both = size + self.sizes[at[fits]]
                found.append(at[fits[100 * (both - least) >= percent * (both + least)]])
        return np.sort(np.concatenate(found)) if found else np.empty(0, int)


class _Sets:
    """The n-gram sets of a corpus, compared without reading those that cannot be similar."""

    def __init__(self, docs: DataFrame, described: DataFrame, n: int, percent: int):
        self.docs, self.n, self.percent = docs, n, percent
        facts = described.where("size > 0").groupBy("node").agg(F.min(F.struct("content", "size", "overlaps")).alias("fact"))
        self.facts = saved(facts.select("node", "fact.*"), "set-facts")

    def read(self, nodes: DataFrame) -> DataFrame:
        """``node`` and ``shingles`` of the wanted ``nodes``, made where their texts are read, perhaps with a few others."""
        n, bits = self.n, marks(self.facts.join(nodes.distinct(), "node", "leftsemi").select("content"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(marked(bits, batch.column(0)))
                for a, b in text_slices(batch.column(1)):
                    sets = [s for s in shingle_sets(batch.column(1)[a:b], n) if len(s)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([_set_hash(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"]
                    )

        sets = self.docs.select(slot("content").alias("slot"), "text").mapInArrow(run, "node long, shingles array<long>")
        return saved(sets.dropDuplicates(["node"]), "wanted-shingles")

    def similar(self, pairs: DataFrame) -> DataFrame:
        """Those ``pairs`` ``a``, ``b`` that are similar."""
        percent = self.percent

        def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                may = np.zeros(len(batch), bool)
                for i, (size, other_size, *overlaps) in enumerate(zip(*(batch.column(k).to_numpy() for k in (2, 3)), *batch.columns[4:])):
                    one, other = (np.frombuffer(x.as_buffer(), np.uint8) for x in overlaps)
                    references, both = min(len(one), len(other)), size + other_size
                    least = np.abs(_folded(one, references) - _folded(other, references)).sum()
                    may[i] = 100 * (both - least) >= percent * (both + least)
                yield batch.select(["a", "b"]).filter(pa.array(may))

        one, other = (self.facts.select(F.col("node").alias(x), F.col("size").alias(f"{x}_size"), F.col("overlaps").alias(f"{x}_overlaps")) for x in "ab")
        alike = F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent
        both = pairs.join(one, "a").join(other, "b").where(alike).select("a", "b", "a_size", "b_size", "a_overlaps", "b_overlaps")
        possible = saved(both.mapInArrow(screen, "a long, b long"), "possible-pairs")
        sets = self.read(possible.select(F.explode(F.array("a", "b")).alias("node")))
        one, other = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
        common = F.size(F.array_intersect("a_set", "b_set"))
        return possible.join(one, "a").join(other, "b").where(100 * common >= percent * (F.size("a_set") + F.size("b_set") - common)).select("a", "b")


def _regions(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The regions ``pivot`` that each ``node`` lies in, with the number of keys ``shared`` there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(0)):
                sets = [s for s in shingle_sets(batch.column(0)[a:b], n) if len(s)]
                if sets:
                    keys = [part_keys(s, percent) for s in sets]
                    nodes = np.repeat([_set_hash(s) for s in sets], [len(k) for k in keys])
                    yield pa.RecordBatch.from_pydict({"node": nodes, "key": np.concatenate(keys).view(np.int64)})

    alike = Window.partitionBy("key")
    keys = docs.select("text").mapInArrow(run, "node long, key long")
    met = keys.withColumns({"pivot": F.min("node").over(alike), "last": F.max("node").over(alike)}).where("pivot < last")
    return saved(met.groupBy("pivot", "node").agg(F.count("*").alias("shared")), "regions")


def _unsettled(regions: DataFrame, groups: DataFrame, facts: DataFrame) -> DataFrame:
    """Members of regions in several groups, with their ``label``, whether they are ``outside`` the largest, and the ``parts`` that those make."""
    labelled = regions.select("pivot", "node").join(groups, "node", "left").select("pivot", "node", F.coalesce("component", "node").alias("label"))
    counted = labelled.join(facts.select("node", "size"), "node").groupBy("pivot", "label").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    total = counted.groupBy("pivot").agg(F.max(F.struct("n", "label", "size")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))
    parts = F.greatest(F.ceil((F.col("n") - F.col("main.n")) / PART), F.ceil((F.col("size") - F.col("main.size")) / PART_SIZE))
    several = total.where("n > main.n").select("pivot", F.col("main.label").alias("main"), parts.cast("int").alias("parts"))
    return saved(labelled.join(several, "pivot").select("pivot", "node", "label", (F.col("label") != F.col("main")).alias("outside"), "parts"), "unsettled-regions")


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[pa.RecordBatch], pa.RecordBatch]]:
    """The part, the documents outside the largest group, and some of the others, from rows sorted by region, part and side."""
    of, held = None, []
    for batch in batches:
        place = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
        cuts = np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            if a == b:
                continue
            if tuple(place[a, :2]) != of:
                of, held = tuple(place[a, :2]), []
            if place[a, 2] == 0:
                held.append(batch.slice(a, b - a))
            elif held:
                yield of, held, batch.slice(a, b - a)


def _across(sets: _Sets, unsettled: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the groups of a region."""
    percent = sets.percent
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    few = unsettled.where("outside").select("pivot", part.alias("part"), F.lit(0).alias("side"), "node", "label")
    every = unsettled.select("pivot", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("side"), "node", "label")
    members = few.union(every)

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition("pivot", "part").sortWithinPartitions("pivot", "part", "side")

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (pivot, part), held, others in _met(batches):
            node, label, sketches = others.column(3).to_numpy(), others.column(4).to_numpy(), _Overlaps(others.column(5).to_numpy(), others.column(6))
            near, found = np.zeros(len(node), bool), []
            for one in held:
                for its_node, its_label, its_size, its_overlaps in zip(*(one.column(i).to_numpy() for i in (3, 4, 5)), one.column(6)):
                    may = sketches.possible(its_size, np.frombuffer(its_overlaps.as_buffer(), np.uint8), percent)
                    may = may[label[may] != its_label]
                    near[may] = True
                    if len(may):
                        found.append((0, its_node, its_label))
            found += [(1, node[i], label[i]) for i in np.flatnonzero(near)]
            side, node, label = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_pydict({"pivot": np.full(len(side), pivot), "part": np.full(len(side), part, np.int32), "side": side.astype(np.int32), "node": node, "label": label})

    schema = "pivot long, part int, side int, node long, label long"
    possible = dealt(members.join(sets.facts.select("node", "size", "overlaps"), "node").select("pivot", "part", "side", "node", "label", "size", "overlaps"))
    possible = saved(possible.mapInArrow(screen, schema).distinct(), "possible-partners")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, group = None, {}

        def top(x: int) -> int:
            while x in group:
                x = group[x]
            return x

        for of, held, others in _met(batches):
            if of != part:
                part, group = of, {}
            node, label, shingles = others.column(3).to_numpy(), others.column(4).to_numpy(), others.column(5)
            sizes, values = np.diff(shingles.offsets.to_numpy()), shingles.flatten().to_numpy()
            starts = np.cumsum(sizes) - sizes
            for one in held:
                for its_node, its_label, its_set in zip(one.column(3).to_numpy(), one.column(4).to_numpy(), one.column(5)):
                    its_set = its_set.values.to_numpy()
                    common = np.add.reduceat(np.isin(values, its_set), starts, dtype=np.int64)
                    linked = np.flatnonzero((label != its_label) & (100 * common >= percent * (sizes + len(its_set) - common)))
                    joining = []
                    for i in linked[np.unique(label[linked], return_index=True)[1]]:
                        # A link between groups that others join already says nothing new.
                        one_top, other_top = top(int(its_label)), top(int(label[i]))
                        if one_top != other_top:
                            group[one_top] = other_top
                            joining.append(node[i])
                    yield pa.RecordBatch.from_pydict({"a": np.full(len(joining), its_node), "b": np.array(joining, np.int64)})

    rows = dealt(possible.join(sets.read(possible.select("node")), "node").select("pivot", "part", "side", "node", "label", "shingles"))
    return rows.mapInArrow(compare, "a long, b long").distinct()


def similar_texts(docs: DataFrame, n: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Documents with the hash of their n-gram set, and the ``component`` of each ``node`` that is linked with others."""
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("content"), "text")
    described = saved(_describe(docs, n), "shingle-sets")
    sets, regions = _Sets(docs, described, n, percent), _regions(docs, n, percent)

    nearest = regions.where("pivot != node").groupBy("node").agg(F.max_by("pivot", F.struct("shared", "pivot")).alias("pivot"))
    groups = components(sets.similar(nearest.select(F.col("node").alias("a"), F.col("pivot").alias("b"))))
    unsettled, before = _unsettled(regions, groups, sets.facts), None
    while True:
        outside = unsettled.where("outside and parts > 1")
        left = outside.count()
        if not left or (before is not None and 2 * left > before):
            break
        before = left
        pivots = outside.groupBy("pivot").agg(F.min(F.struct(F.xxhash64("node", F.lit(left)), "node", "label")).alias("new"))
        pairs = outside.join(pivots, "pivot").where("label != new.label").select(F.col("node").alias("a"), F.col("new.node").alias("b"))
        groups = _joined(groups, sets.similar(pairs.distinct()))
        unsettled = _unsettled(unsettled, groups, sets.facts)
    return described.select("doc_id", "content", "node", "size"), _joined(groups, _across(sets, unsettled))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after adding ``links`` between their members."""
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def _groups(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id``, ``content``, ``size`` and ``group`` of each document; null groups for texts without words."""
    described, groups = similar_texts(docs, n, percent)
    labelled = described.join(groups, "node", "left")
    return saved(labelled.select("doc_id", "content", "size", F.coalesce("component", "node").alias("group")), "similar-groups")


def group_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The group of similar texts that each document belongs to.

    Two documents are linked when their sets of lower-case ``n``-word shingles
    have at least ``percent`` percent of their union in common. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable by links. A text of fewer than ``n`` words is one shingle; null and
    empty texts have none and are linked with nothing. A row without a
    ``doc_id`` takes part and gets the id of its group, if any.
    """
    labelled = _groups(docs, n, percent)
    smallest = saved(labelled.where("size > 0").groupBy("group").agg(F.min("doc_id").alias("smallest")), "group-ids")
    return labelled.join(smallest, "group", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, that come first in their group of similar texts (see :func:`group_similar`).

    The row of smallest ``doc_id`` stays. Texts without words all stay, but of
    rows with the same id and text only one.
    """
    labelled = _groups(docs, n, percent)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "content"))["content"]
    kept = labelled.where("size > 0").groupBy("group").agg(first.alias("kept")).select("kept").union(labelled.where("size = 0").select("content"))
    rows = docs.select(F.xxhash64("doc_id", "text").alias("content"), F.struct("*").alias("row"))
    return rows.join(saved(kept.distinct(), "kept-texts"), F.col("content") == F.col("kept")).dropDuplicates(["content"]).select("row.*")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of all ``documents`` by four-word shingles of which 85% are common (see :func:`group_similar`)."""
    return group_similar(spark.read.parquet(f"{base_dir}/documents.parquet"), n=4, percent=85)
