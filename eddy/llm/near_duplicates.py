"""Groups of near-duplicate documents by weighted min-wise sampling.

1. Count in how many documents each shingle occurs.  The counts are kept in a table of
   fixed size, so the weights need no table of all shingles.
2. Draw consistent weighted samples (ICWS) from each document's TF-IDF shingles.  Two
   documents agree in a sample with a probability equal to their weighted Jaccard
   similarity.
3. Texts that agree in all samples of a band share a bucket.  Each bucket compares its
   texts with one leader, not with each other, so a bucket gives as many pairs as it has
   texts.  Then small buckets, and the small ones among those that two bands make of a large
   one, compare all texts that are still in different groups, each pair in one bucket only.
   Large buckets go on with new leaders while these join many texts.  The rest of them is
   compared completely, block against block, so a pair needs only one common band.
4. Every pair is verified by its weighted Jaccard similarity over the whole texts, and the
   links are joined into groups.

Exact copies are folded first and never compared.

The inverse document frequency is ``N / (N + df)``: a shingle of every document weighs half
as much as a rare one.  The usual logarithm would weigh the few words that differ between
the copies of a large group many times more than all they share, and so split the group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.groups import connected_groups
from eddy.llm.shingles import mix, shingle_sets, text_blocks
from eddy.session import Workspace, materialize

BANDS, ROWS = 12, 3
#: Slots of the document-frequency table.
SLOTS = 1 << 17
#: Buckets up to this size compare all their texts in the end.
SMALL_BUCKET = 64
#: Texts of a larger bucket that are compared with as many others in one task.
BLOCK = 256
#: Pairs are verified if at least this share of their samples agrees.  At a similarity of
#: 0.8 the share is below it once in a million pairs.
LIKELY = 0.45
#: Up to so many ids of pairs are broadcast to select texts; more are joined by shuffling.
BROADCAST_IDS = 2_000_000


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Documents per shingle slot over all of ``docs(doc_id, text)``, and their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, texts in text_blocks(batch):
                found = np.concatenate([h for h, _ in shingle_sets(texts)])
                total += np.bincount((found % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": np.append(slots, -1), "docs": np.append(total[slots], rows)})

    # at most SLOTS + 1 rows reach the driver
    counts = (docs.select("text").mapInArrow(count, "slot long, docs long").groupBy("slot").agg(F.sum("docs").alias("docs"))).toPandas()
    table = np.zeros(SLOTS + 1, np.int64)
    table[counts["slot"]] = counts["docs"]
    return table[:-1], int(table[-1])


def shingle_weights(hashes: np.ndarray, counts: np.ndarray, slots: np.ndarray, total: int) -> np.ndarray:
    """Sublinear term frequency times inverse document frequency."""
    return (1 + np.log(counts)) * total / (total + slots[(hashes % np.uint64(SLOTS)).astype(np.int64)])


def weighted_samples(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, samples: int) -> np.ndarray:
    """Improved consistent weighted samples: one row per text, one 64-bit identity a sample.

    The texts' shingles lie end to end, each text beginning at its entry of ``starts``.
    """
    lengths = np.diff(np.append(starts, len(hashes)))
    owner = np.repeat(np.arange(len(starts)), lengths)
    log_weight, unit, low = np.log(weights), 2.0 ** -24, np.uint64(0xFFFFFF)
    out = np.zeros((len(starts), samples), np.uint64)
    for k in range(samples):
        a = mix(hashes + np.uint64(0x9E3779B97F4A7C15 * (2 * k + 1) % 2 ** 64))
        b = mix(a + np.uint64(k + 1))
        uniform = [((x >> np.uint64(shift)) & low) * unit + unit / 2 for x in (a, b) for shift in (40, 16)]
        shift = ((((a & np.uint64(0xFFFF)) << np.uint64(8)) | (b & np.uint64(0xFF))) * unit)
        gamma = -np.log(uniform[0] * uniform[1])
        level = np.floor(log_weight / gamma + shift)
        value = np.log(-np.log(uniform[2] * uniform[3])) - gamma * (level - shift + 1)
        least = np.flatnonzero(value == np.minimum.reduceat(value, starts)[owner])[::-1]
        out[owner[least], k] = mix(hashes[least] + level[least].astype(np.int64).view(np.uint64))
    return out


def sketches(docs: DataFrame, slots: np.ndarray, total: int) -> DataFrame:
    """``(doc_id, text_key, bands, samples)`` of each document that has a word."""
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.binary()), ("bands", pa.list_(pa.int64())),
                        ("samples", pa.list_(pa.int16()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_blocks(batch):
                sets = shingle_sets(texts)
                some = [i for i, (h, _) in enumerate(sets) if len(h)]
                if not some:
                    continue
                hashes = np.concatenate([sets[i][0] for i in some])
                weights = shingle_weights(hashes, np.concatenate([sets[i][1] for i in some]), shared.value, total)
                starts = np.cumsum([0] + [len(sets[i][0]) for i in some[:-1]])
                drawn = weighted_samples(hashes, weights, starts, BANDS * ROWS)
                bands = np.zeros((len(some), BANDS), np.uint64)
                for r in range(ROWS):
                    bands = mix(bands + drawn[:, r::ROWS])
                keys = [hashlib.md5(" ".join(texts[i].lower().split()).encode("utf-8", "replace")).digest() for i in some]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array([begin + i for i in some])), "text_key": keys,
                    "bands": list(bands.view(np.int64)), "samples": list((drawn & np.uint64(0x7FFF)).astype(np.int16))}, schema)

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, text_key binary, bands array<long>, samples array<short>")


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over the sum of the larger ones; hashes are sorted."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    return float(both / (a[1].sum() + b[1].sum() - both))


def verified(pairs: DataFrame, docs: DataFrame, slots: np.ndarray, total: int, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` of a stored table whose whole texts reach the similarity."""
    shared = docs.sparkSession.sparkContext.broadcast(slots)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    if 2 * pairs.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), 200):
                part = frame.iloc[i:i + 200]
                sets = {}
                for name in "ab":
                    new = part.drop_duplicates(name)
                    sets |= dict(zip(new[name], shingle_sets(new[f"text_{name}"].tolist()), strict=True))
                sets = {k: (h, shingle_weights(h, n, shared.value, total)) for k, (h, n) in sets.items()}
                alike = [weighted_jaccard(sets[a], sets[b]) >= threshold for a, b in zip(part["a"], part["b"], strict=True)]
                yield part.loc[alike, ["a", "b"]]

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInPandas(check, "a long, b long")


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, copy_of, group_id)`` for every document row.

    ``copy_of`` is the smallest id with the same words in the same order, ``group_id`` the
    smallest id of the near-duplicate group; both are the document's own id if it has no
    duplicate.  Texts without a word (null, empty, blank) are like no other.  A row without
    an id has null in all columns.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    with Workspace(docs.sparkSession, "near-duplicates") as work:
        found = materialize(_grouped_texts(docs.where(F.col("doc_id").isNotNull()), threshold, work), work.spark, "near-duplicate-groups")
    wordless = docs.where(F.col("doc_id").isNull() | F.col("text").isNull() | ~F.col("text").rlike(r"(?U)\S")).select("doc_id")
    return found.unionByName(wordless.select("doc_id", F.col("doc_id").alias("copy_of"), F.col("doc_id").alias("group_id")))


def _grouped_texts(docs: DataFrame, threshold: float, work: Workspace) -> DataFrame:
    """``(doc_id, copy_of, group_id)`` of the documents that have a word."""
    slots, total = document_frequencies(docs)
    drawn = work.store(sketches(docs, slots, total), "sketches")
    # equal words give equal samples, so those of any copy will do
    texts = work.store(drawn.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("samples").alias("samples")), "texts")
    samples = work.store(texts.select("doc_id", "samples").dropDuplicates(["doc_id"]), "samples")
    buckets = texts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = buckets.groupBy("band", "key").agg(F.count("*").alias("texts"), F.min("doc_id").alias("leader")).where("texts > 1")
    members = work.store(buckets.join(shared, ["band", "key"]), "open-buckets")

    search = _LinkSearch(docs, slots, total, threshold, work)
    search.add(_likely_pairs(members, samples))
    members = search.unfinished(members.drop("leader").withColumn("group_id", F.col("doc_id")))
    large = members.where(F.col("texts") > SMALL_BUCKET)
    finer = work.store(_finer_buckets(large), "finer-buckets")
    search.add(_small_bucket_pairs(members.unionByName(finer).where(F.col("texts") <= SMALL_BUCKET), samples))
    # two alike texts may have a single band in common, so the large buckets themselves go on
    members, before = search.unfinished(large), None
    for turn in range(1, 1000):
        # leaders save comparisons only while they finish many texts
        left = members.count()
        if not left or before and left > 0.8 * before or not search.add(_likely_pairs(_with_leaders(members, turn), samples)):
            break
        members, before = search.unfinished(members), left
    if left:
        search.add_all(members)
    copies = texts.select("text_key", F.col("doc_id").alias("copy_of"))
    if search.groups is None:
        result = copies.withColumn("group_id", F.col("copy_of"))
    else:
        result = copies.join(search.groups.withColumnRenamed("doc_id", "copy_of"), "copy_of", "left").withColumn(
            "group_id", F.coalesce("group_id", "copy_of"))
    return drawn.select("doc_id", "text_key").join(result, "text_key").select("doc_id", "copy_of", "group_id")


def _likely_pairs(members: DataFrame, samples: DataFrame) -> DataFrame:
    """``(a, b)`` with ``a > b``: each text and the ``leader`` of its bucket if their samples mostly agree.

    Buckets hold ids only.  A pair gets its samples once, in however many buckets it is.
    """
    pairs = members.where("doc_id <> leader").select(
        F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b")).distinct()
    both = pairs.join(samples.toDF("a", "of_a"), "a").join(samples.toDF("b", "of_b"), "b")
    agree = F.size(F.filter(F.zip_with("of_a", "of_b", lambda x, y: x == y), lambda x: x))
    return both.where(agree >= LIKELY * BANDS * ROWS).select("a", "b")


def _with_leaders(members: DataFrame, turn: int) -> DataFrame:
    """Each text with its buckets' leaders of this turn, where their groups differ.

    The leader belongs to the bucket's largest group, so only the texts outside it are
    compared.  It is chosen by a hash that changes with the turn.
    """
    groups = members.groupBy("band", "key", "group_id").agg(
        F.count("*").alias("size"), F.min(F.struct(F.xxhash64("doc_id", F.lit(turn)).alias("order"), "doc_id")).alias("first"))
    leaders = groups.groupBy("band", "key").agg(
        F.min(F.struct((-F.col("size")).alias("size"), "first", "group_id")).alias("best"))
    leaders = leaders.select("band", "key", F.col("best.first.doc_id").alias("leader"), F.col("best.group_id").alias("leader_group"))
    return members.join(leaders, ["band", "key"]).where("group_id <> leader_group")


def _finer_buckets(members: DataFrame) -> DataFrame:
    """Buckets of texts that agree in two bands, from the members of large buckets.

    Two texts with a similarity of 0.8 agree in two or more of the bands in 997 of 1000 cases.
    """
    keys = members.groupBy("doc_id", "group_id").agg(
        F.array_sort(F.collect_list(F.struct("band", "key"))).alias("keys"))
    pairs = F.flatten(F.transform("keys", lambda x: F.transform(
        F.filter("keys", lambda y: y["band"] > x["band"]),
        lambda y: F.struct(((x["band"] + 1) * BANDS + y["band"]).alias("band"), F.xxhash64(x["key"], y["key"]).alias("key")))))
    finer = keys.select("doc_id", "group_id", F.inline(pairs))
    sizes = finer.groupBy("band", "key").agg(F.count("*").alias("texts")).where(F.col("texts") > 1)
    return finer.join(sizes, ["band", "key"])


def _small_bucket_pairs(members: DataFrame, samples: DataFrame) -> DataFrame:
    """All pairs of small buckets' texts that are in different groups and likely alike, each once.

    A bucket's texts, at most ``SMALL_BUCKET``, are one row, and all their samples are
    compared at once.  Two texts may share many buckets.  Each text knows all small buckets
    that it is in, so a pair is given by the first of its common buckets only.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for here, ids, groups, drawn, buckets in zip(*(batch.column(i) for i in range(5)), strict=True):
                ids, groups = np.array(ids.as_py()), np.array(groups.as_py())
                drawn = drawn.values.flatten().to_numpy().reshape(len(ids), -1)
                alike = (drawn[:, None] == drawn[None]).sum(2) >= LIKELY * BANDS * ROWS
                a, b = np.nonzero(alike & (ids[:, None] > ids[None]) & (groups[:, None] != groups[None]))
                here, own = here.as_py(), [set(x) for x in buckets.as_py()]
                first = np.array([min(own[i] & own[j]) == here for i, j in zip(a, b, strict=True)], bool)
                left.append(ids[a[first]])
                right.append(ids[b[first]])
            yield pa.RecordBatch.from_pydict({"a": np.concatenate(left), "b": np.concatenate(right)})

    members = members.select("doc_id", "group_id", F.xxhash64("band", "key").alias("bucket"))
    known = members.groupBy("doc_id").agg(F.collect_set("bucket").alias("buckets")).join(samples, "doc_id")
    rows = members.join(known, "doc_id").groupBy("bucket").agg(
        F.collect_list(F.struct("doc_id", "group_id", "samples", "buckets")).alias("texts"))
    return rows.select("bucket", "texts.doc_id", "texts.group_id", "texts.samples", "texts.buckets").mapInArrow(compare, "a long, b long")


def _block_pairs(members: DataFrame) -> DataFrame:
    """``(pair, block, doc_id, group_id)``: the texts of any two blocks of a bucket that have to be compared.

    A group of at least ``BLOCK`` texts has blocks of its own, which are not compared with
    each other.  All smaller groups of the bucket share blocks, also compared within.
    """
    bucket = ["band", "key"]
    sizes = members.groupBy(*bucket, "group_id").agg(F.count("*").alias("size")).withColumn(
        "home", F.when(F.col("size") >= BLOCK, F.col("group_id")))
    mixed = sizes.where(F.col("home").isNull()).groupBy(*bucket).agg(F.sum("size").alias("mixed"))
    homes = sizes.join(mixed, bucket, "left").select(
        *bucket, "group_id", "home", F.ceil(F.when(F.col("home").isNull(), F.col("mixed")).otherwise(F.col("size")) / BLOCK).alias("parts"))
    dealt = members.select(*bucket, "group_id", "doc_id").join(homes, [*bucket, "group_id"]).withColumn(
        "block", F.struct("home", F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part")))
    blocks = homes.select(*bucket, "home", "parts").distinct().select(
        *bucket, F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda n: F.struct("home", n.alias("part")))).alias("block"))
    pairs = blocks.withColumnRenamed("block", "one").join(blocks.withColumnRenamed("block", "other"), bucket).where(
        (F.col("one") <= F.col("other")) & ~F.coalesce(F.col("one.home") == F.col("other.home"), F.lit(False)))
    sides = pairs.select(*bucket, F.struct(*bucket, "one", "other").alias("pair"),
                         F.explode(F.array_distinct(F.array("one", "other"))).alias("block"))
    named = lambda rows: rows.withColumn("block", F.to_json("block"))
    return named(dealt).join(named(sides), [*bucket, "block"]).select(F.to_json("pair").alias("pair"), "block", "doc_id", "group_id")


def similar_pairs(sets: list[tuple[np.ndarray, np.ndarray]], groups: np.ndarray, wanted: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Pairs of weighted shingle sets that reach the similarity, enough to connect all that such pairs connect.

    Only ``wanted`` pairs are compared.  Sets that ``groups`` or earlier pairs connect are not
    compared again.  The sum of ``sqrt(a b)`` over common shingles is at least that of
    ``min(a, b)`` and is a matrix product, so it rules out most pairs at once.
    """
    owner = np.repeat(np.arange(len(sets)), [len(h) for h, _ in sets])
    _, column, holders = np.unique(np.concatenate([h for h, _ in sets]), return_inverse=True, return_counts=True)
    roots = np.sqrt(np.concatenate([w for _, w in sets]))
    common = holders[column] > 1
    order = np.flatnonzero(common)[np.argsort(column[common], kind="stable")]
    column = np.cumsum(np.diff(column[order], prepend=-1) > 0) - 1
    most = np.zeros((len(sets), len(sets)))
    for begin in range(0, column[-1] + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [begin, begin + 4096]))
        dense = np.zeros((len(sets), 4096), np.float32)
        dense[owner[order[part]], column[part] - begin] = roots[order[part]]
        most += dense @ dense.T
    weight = np.array([w.sum() for _, w in sets])
    possible = most * (1 + threshold) >= threshold * (weight[:, None] + weight[None]) * (1 - 1e-4)
    group, found = np.unique(groups, return_inverse=True)[1], []
    for i, j in zip(*np.nonzero(np.triu(possible & wanted, 1)), strict=True):
        if group[i] != group[j] and weighted_jaccard(sets[i], sets[j]) >= threshold:
            found.append((i, j))
            group[group == group[j]] = group[i]
    return found


class _LinkSearch:
    """Verifies candidate pairs and keeps the groups that the links found so far make."""

    def __init__(self, docs: DataFrame, slots: np.ndarray, total: int, threshold: float, work: Workspace):
        self.docs, self.slots, self.total = docs, slots, total
        self.threshold, self.work = threshold, work
        self.groups: DataFrame | None = None
        self.tried: DataFrame | None = None

    def add(self, pairs: DataFrame) -> bool:
        """Verify pairs not tried before; True if there was a link among them."""
        if self.tried is not None:
            pairs = pairs.join(self.tried, ["a", "b"], "left_anti")
        likely = self.work.store(pairs, "likely-pairs")
        if likely.isEmpty():
            return False
        self.tried = likely if self.tried is None else self.tried.unionByName(likely)
        return self._connect(verified(likely, self.docs, self.slots, self.total, self.threshold))

    def add_all(self, members: DataFrame) -> bool:
        """Compare all texts of each bucket that are in different groups; True if there was a link."""
        slots, total, threshold = self.docs.sparkSession.sparkContext.broadcast(self.slots), self.total, self.threshold

        def compare(rows: pa.Table) -> pa.Table:
            ids, groups = rows.column("doc_id").to_numpy(), rows.column("group_id").to_numpy()
            _, block = np.unique(rows.column("block").to_numpy(), return_inverse=True)
            sets = [(h, shingle_weights(h, n, slots.value, total)) for batch in rows.to_batches()
                    for _, texts in text_blocks(batch) for h, n in shingle_sets(texts)]
            wanted = (block[:, None] != block[None]) | (block.max() == 0)
            found = np.array(similar_pairs(sets, groups, wanted, threshold), np.int64).reshape(-1, 2)
            return pa.table({"a": ids[found].max(1), "b": ids[found].min(1)})

        texts = self.docs.select("doc_id", "text").join(members.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
        rows = _block_pairs(members).join(texts, "doc_id")
        return self._connect(rows.groupBy("pair").applyInArrow(compare, "a long, b long").distinct())

    def _connect(self, links: DataFrame) -> bool:
        """Join the groups that the links connect; False if there are none."""
        links = self.work.store(links, "links")
        if links.isEmpty():
            return False
        if self.groups is not None:
            links = links.unionByName(self.groups.select(F.col("doc_id").alias("a"), F.col("group_id").alias("b")))
        self.groups = connected_groups(links)
        return True

    def unfinished(self, members: DataFrame) -> DataFrame:
        """The members of buckets whose texts are still in different groups."""
        if self.groups is not None:
            members = members.drop("group_id").join(self.groups, "doc_id", "left").withColumn(
                "group_id", F.coalesce("group_id", "doc_id"))
        mixed = members.groupBy("band", "key").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high")).where("low <> high")
        return self.work.store(members.join(mixed, ["band", "key"], "left_semi"), "open-buckets", replace=True)
