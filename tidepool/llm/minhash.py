"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Two sets agree in each of many minima with a chance equal to their similarity. Documents
that agree in all minima of a band are candidates. Their signatures are then compared batch
by batch; a pair is dropped as soon as the matches seen so far leave less than a chosen
chance that it is similar enough. What is left is confirmed on the full sets.

Within a band's bucket every document meets the first one. Only where this leaves a
bucket in several groups do the documents outside its largest group meet all others;
this happens in blocks, each within one task, which hands on no more than one link
between a document and another group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import components
from tidepool.llm.jaccard import shingle_sets
from tidepool.llm.marks import marked, marks, slot
from tidepool.llm.store import saved
from tidepool.llm.wordhash import mix, text_slices, window_hashes

#: Sets of similarity 0.8 share no band with a chance of 5 in 10 million.
BANDS, BAND_ROWS = 48, 6
HASHES = BANDS * BAND_ROWS
#: Minima compared at a time, and the chance at which a similar pair may be dropped by it.
BATCH, MISS = 48, 1e-6
#: Shingles of the documents that the others of a bucket are compared with in one task.
BLOCK = 1 << 20

_random = np.random.default_rng(20)
FLIPS = _random.integers(0, 1 << 32, HASHES, np.uint32)
FACTORS = _random.integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)


def least_matches(percent: int) -> np.ndarray:
    """How many of the first 0, 1, 2, ... minima must match for a pair to stay.

    With every similarity equally likely at first, the chance that it is t or more after m of
    n matches is that of at most m heads in n + 1 throws of a coin that falls so with chance t.
    """
    t = percent / 100
    need = np.zeros(HASHES + 1, int)
    for n in range(HASHES + 1):
        chance = np.cumsum([comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n + 1)])
        need[n] = np.searchsorted(chance, MISS)
    return need


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The :data:`HASHES` minima of each nonempty set."""
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    found = np.empty((len(sets), HASHES), np.uint32)
    for k in range(HASHES):
        found[:, k] = np.minimum.reduceat((values ^ FLIPS[k]) * FACTORS[k], starts)
    return found


def _describe(docs: DataFrame, n: int) -> DataFrame:
    """Each document's set: its size, two hashes of it, its signature and its bands, with a number for the row."""
    schema = pa.schema([("doc_id", pa.int64()), ("content", pa.binary()), ("row", pa.int64()), ("size", pa.int64()), ("first", pa.int64()), ("second", pa.int64()), ("signature", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for a, b in text_slices(batch.column(2)):
                sets = list(shingle_sets(batch.column(2)[a:b], n))
                sizes = np.array([len(s) for s in sets])
                filled = np.flatnonzero(sizes)
                firsts, seconds, signatures, bands = ([None] * len(sets) for _ in range(4))
                if len(filled):
                    found = minima([sets[i] for i in filled])
                    keys = np.arange(BANDS, dtype=np.uint64)[None, :]
                    for k in range(BAND_ROWS):
                        keys = mix((keys << np.uint64(8)) ^ keys ^ (found[:, k::BAND_ROWS].astype(np.uint64) << np.uint64(20)) ^ np.uint64(k))
                    for i, signature, key in zip(filled, found.astype(np.uint8), keys.view(np.int64)):
                        firsts[i], seconds[i] = (int(window_hashes(s, len(s)).view(np.int64)[0]) for s in (sets[i], mix(sets[i] + np.uint64(1))))
                        signatures[i], bands[i] = signature.tobytes(), key
                columns = [*batch.columns[:2], pa.array(np.arange(row, row + b - a))]
                row += b - a
                yield pa.RecordBatch.from_arrays(
                    [*(c[a:b] for c in columns[:2]), columns[2], pa.array(sizes, pa.int64()), *(pa.array(v, f.type) for v, f in zip((firsts, seconds, signatures, bands), list(schema)[4:]))], schema=schema
                )

    return docs.select("doc_id", "content", "text").mapInArrow(run, "doc_id long, content binary, row long, size long, first long, second long, signature binary, bands array<long>")


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def _compare(one: np.ndarray, other: np.ndarray, need: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of signatures stay, and in how many minima they match, looking at one batch after the other."""
    left, matches = np.arange(len(one)), np.zeros(len(one), int)
    for at in range(0, HASHES, BATCH):
        matches = matches + (one[left, at : at + BATCH] == other[left, at : at + BATCH]).sum(axis=1)
        stay = matches >= need[at + BATCH]
        left, matches = left[stay], matches[stay]
    return left, matches


def _likely(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The pairs ``node``, ``pivot`` whose signatures leave a chance of similarity, with their ``matches``."""
    need = least_matches(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, matches = _compare(_signatures(batch.column(2)), _signatures(batch.column(3)), need)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(left)), batch.column(1).take(pa.array(left)), pa.array(matches)], ["node", "pivot", "matches"])

    ends = [described.select(F.col("row").alias(name), F.col("signature").alias(f"{name}_signature")) for name in ("node", "pivot")]
    both = pairs.join(ends[0], "node").join(ends[1], "pivot").select("node", "pivot", "node_signature", "pivot_signature")
    return both.mapInArrow(run, "node long, pivot long, matches long")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` with ``similar``: whether the full sets of ``node`` and ``pivot`` are."""
    one, other = (sets.select(F.col("row").alias(name), F.col("shingles").alias(f"{name}_set")) for name in ("node", "pivot"))
    common = F.size(F.array_intersect("node_set", "pivot_set"))
    union = F.size("node_set") + F.size("pivot_set") - common
    return pairs.join(one, "node").join(other, "pivot").select(*pairs.columns, (100 * common >= percent * union).alias("similar"))


def _sets(docs: DataFrame, described: DataFrame, rows: DataFrame, n: int) -> DataFrame:
    """The full sets of some ``rows``, read from their texts.

    A table of bits of fixed size tells where the texts are read which of them may be
    wanted, so that texts are not shuffled, and of the others hardly any set is made.
    """
    wanted = saved(described.join(rows, "row", "leftsemi").select("row", "content"), "wanted-rows")
    bits = marks(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(marked(bits, batch.column(1)))
            for a, b in text_slices(batch.column(2)):
                sets = [s.view(np.int64) for s in shingle_sets(batch.column(2)[a:b], n)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(sets, pa.list_(pa.int64()))], ["content", "shingles"])

    sets = docs.select("content", slot("content").alias("slot"), "text").mapInArrow(run, "content binary, shingles array<long>")
    return sets.join(wanted, "content").select("row", "shingles").dropDuplicates(["row"])


def _halves(sets: DataFrame) -> DataFrame:
    """``sets`` with 32 bits of each shingle, as bytes: enough to tell which pairs may be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = [(s.values.to_numpy() >> 32).astype(np.int32).tobytes() for s in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(halves, pa.binary())], ["row", "shingles"])

    return sets.select("row", "shingles").mapInArrow(run, "row long, shingles binary")


def _links_across(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the groups of a bucket, from rows sorted by bucket, block and side; those of side 0 are held."""
    need = least_matches(percent)
    of, held = None, []
    for batch in batches:
        place = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
        cuts = np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            if tuple(place[a, :2]) != of:
                of, held = tuple(place[a, :2]), []
            node, label, signature, bands, shingles = (batch.column(i)[a:b] for i in range(3, 8))
            node, label, signature, bands = node.to_numpy(), label.to_numpy(), _signatures(signature), bands.flatten().to_numpy().reshape(-1, BANDS)
            sets = [np.frombuffer(s.as_buffer(), np.uint32) for s in shingles]
            if place[a, 2] == 0:
                held.extend(zip(node, label, signature, bands, sets))
                continue
            for its_node, its_label, its_signature, its_bands, its_set in held:
                others = np.flatnonzero(label != its_label)
                others = others[_compare(np.broadcast_to(its_signature, (len(others), HASHES)), signature[others], need)[0]]
                # Two documents are compared in the first bucket that they share.
                others = others[its_bands[(bands[others] == its_bands).argmax(axis=1)] == of[0]]
                if not len(others):
                    continue
                sizes = np.array([len(sets[i]) for i in others])
                inside = np.isin(np.concatenate([sets[i] for i in others]), its_set)
                common = np.add.reduceat(inside, np.cumsum(sizes) - sizes, dtype=int)
                others = others[100 * common >= percent * (sizes + len(its_set) - common)]
                others = others[np.unique(label[others], return_index=True)[1]]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(others), its_node)), pa.array(node[others])], ["node", "pivot"])


def _across(described: DataFrame, sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``node``, ``pivot`` that join the groups of a bucket, as far as half of each shingle tells; ``members`` has ``key``, ``node`` and ``label``."""
    sized = members.join(described.select(F.col("row").alias("node"), "size"), "node")
    groups = sized.groupBy("key", "label").agg(F.count("*").alias("members"), F.sum("size").alias("size"))
    groups = groups.groupBy("key").agg(F.max_by(F.struct("label", "size"), F.struct("members", "label")).alias("main"), F.count("*").alias("groups"), F.sum("members").alias("members"), F.sum("size").alias("size"))
    split = groups.where("groups > 1 and members > 2").select("key", F.col("main.label").alias("main"), F.ceil((F.col("size") - F.col("main.size")) / BLOCK).cast("int").alias("blocks"))
    split = saved(members.join(split, "key"), "split-buckets")
    rows = split.select(F.col("node").alias("row")).distinct()
    halves = _halves(sets.join(rows, "row", "leftsemi"))
    facts = saved(described.select("row", "signature", "bands").join(halves, "row").withColumnRenamed("row", "node"), "split-sets")
    met, columns = split.join(facts, "node"), ["node", "label", "signature", "bands", "shingles"]
    few = met.where("label != main").select("key", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), F.lit(0).alias("side"), *columns)
    all_ = met.select("key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("side"), *columns)
    rows = few.union(all_).repartition("key", "block").sortWithinPartitions("key", "block", "side")
    return rows.mapInArrow(lambda batches: _links_across(batches, percent), "node long, pivot long").distinct()


def group_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Two documents are linked when their sets of lower-case ``n``-word shingles have at least ``percent``
    percent of their union in common. Returns for every row ``doc_id``, ``n_shingles``, ``component_id``, the
    smallest ``doc_id`` reachable by links, and ``kept``, whether it is that one. A text of fewer than ``n``
    words is one shingle; null and empty texts have none and are linked with nothing. A row without
    ``doc_id`` takes part and gets the id of its group, if any. No rows, no result.
    """
    name = F.unhex(F.md5(F.concat_ws(":", F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")))))
    docs = docs.select(F.col("doc_id").cast("long"), name.alias("content"), "text")
    described = saved(_describe(docs, n), "signatures")
    # Equal sets are one node, named by one of their rows.
    same = described.where("size > 0").groupBy("first", "second").agg(F.min("row").alias("node"), F.min("doc_id").alias("least_id"))
    same = saved(same, "equal-sets")
    bands = described.join(same.select(F.col("node").alias("row")), "row", "leftsemi").select(F.col("row").alias("node"), F.explode("bands").alias("key"))
    pivots = bands.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last").drop("last")
    members = saved(bands.join(pivots, "key"), "band-members")

    likely = saved(_likely(members.where("node != pivot").select("node", "pivot").distinct(), described, percent), "likely-pairs")
    sets = saved(_sets(docs, described, members.select(F.col("node").alias("row")).distinct(), n), "candidate-sets")
    # The most alike first; other pairs of a node only where it is not in the same star already.
    nearest = likely.groupBy("node").agg(F.max_by("pivot", F.struct("matches", "pivot")).alias("pivot"))
    nearest = saved(_similar(nearest, sets, percent), "nearest-pairs")
    centre = nearest.select("node", F.col("pivot").alias("tried"), F.when(F.col("similar"), F.col("pivot")).alias("centre"))
    pivot_centre = nearest.where("similar").select(F.col("node").alias("pivot"), F.col("pivot").alias("pivot_centre"))
    rest = likely.join(centre, "node").join(pivot_centre, "pivot", "left").where(
        (F.col("pivot") != F.col("tried")) & (F.coalesce("centre", "node") != F.coalesce("pivot_centre", "pivot"))
    )
    links = nearest.where("similar").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    links = links.union(_similar(rest.select("node", "pivot"), sets, percent).where("similar").select("node", "pivot"))
    grouped = saved(components(links), "near-groups")

    labelled = members.join(grouped, "node", "left").select("key", "node", F.coalesce("component", "node").alias("label"))
    found = saved(_across(described, sets, labelled, percent), "links-across")
    if not found.isEmpty():
        found = _similar(found, sets, percent).where("similar").select("node", "pivot")
        grouped = saved(components(grouped.select(F.col("node").alias("a"), F.col("component").alias("b")).union(found)), "near-groups")

    sets_of = same.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = sets_of.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = saved(sets_of.join(least, "component").select("first", "second", "component_id"), "named-sets")
    component_id = F.coalesce("component_id", "doc_id")
    return described.join(named, ["first", "second"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates among all ``documents`` by two-word shingles of which 80% are common (see :func:`group_near_duplicates`)."""
    return group_near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), n=2, percent=80)
