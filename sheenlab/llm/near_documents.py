"""Near-duplicate documents: SuperMinHash signatures, banding, verification on whole sets, grouping.

A document is its set of distinct word shingles.  Signatures only propose which
documents may be alike; every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheenlab.llm.common import parts, saved, table
from sheenlab.llm.components import connected, labels
from sheenlab.llm.words import mix, shingle_sets, text_bytes
from sheenlab.shipping import ship_package

SHINGLE_WORDS = 5
#: Slots of a signature.  A prime, so that start and stride give every pair of slots alike.
SLOTS = 127
#: 21 bands of 6 slots miss a pair at a similarity of 0.85 five times in 100,000.
BANDS, BAND_SLOTS = 21, 6
#: Documents that may be alike are compared in blocks of about so many shingles and documents.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 500_000, 1000
#: So many documents of a cluster's largest group meet so many of each other group.
HUB_DOCUMENTS, PROBES = 16, 4
#: A table of five numbers a row is sent to all tasks up to so many rows, eight megabytes.
SENT_ROWS = 200_000


def super_minhash(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of SLOTS numbers for each set of hashes; sets are slices of ``values`` between ``starts``.

    Each element visits all slots in an order of its own, a walk with random start
    and stride, and offers its turn plus a random fraction.  A slot keeps the least
    offer.  Turns rise, so a set is done once each slot holds an offer of an earlier
    turn: after one to three turns for a few hundred elements.
    """
    sets = len(starts) - 1
    best = np.full(sets * SLOTS, np.iinfo(np.int64).max)
    owner = np.repeat(np.arange(sets), np.diff(starts))
    seed = mix(values ^ np.uint64(0x5851F42D4C957F2D))
    slot = (seed % np.uint64(SLOTS)).astype(np.int64)
    stride = 1 + ((seed >> np.uint64(32)) % np.uint64(SLOTS - 1)).astype(np.int64)
    for turn in range(SLOTS):
        if not len(owner):
            break
        offer = (turn << 48) | (mix(seed + np.uint64(turn + 1)) >> np.uint64(16)).astype(np.int64)
        np.minimum.at(best, owner * SLOTS + slot, offer)
        slot = (slot + stride) % SLOTS
        open_ = (best.reshape(sets, SLOTS).max(axis=1) >= (turn + 1) << 48)[owner]
        if not open_.all():
            owner, slot, stride, seed = owner[open_], slot[open_], stride[open_], seed[open_]
    return best.reshape(sets, SLOTS)


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    grid = signatures[:, : BANDS * BAND_SLOTS].astype(np.uint64).reshape(len(signatures), BANDS, BAND_SLOTS)
    key = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), grid.shape[:2])
    for k in range(BAND_SLOTS):
        key = mix(key ^ grid[:, :, k])
    return key.view(np.int64)


def _set_keys(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that equal sets share: two sums over differently mixed elements."""
    sums = []
    for salt in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(salt)), dtype=np.uint64)])
        sums.append((total[starts[1:]] - total[starts[:-1]]).view(np.int64))
    return sums[0], sums[1]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches, "text"):
        values, starts = shingle_sets(*text_bytes(batch.column("text")), SHINGLE_WORDS)
        keys = _set_keys(values, starts)
        bands = pa.FixedSizeListArray.from_arrays(pa.array(_band_keys(super_minhash(values, starts)).ravel()), BANDS).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(np.diff(starts), pa.int64()), *map(pa.array, keys), bands],
            names=["doc_id", "text_key", "n_shingles", "set1", "set2", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches, "text"):
        values, starts = shingle_sets(*text_bytes(batch.column("text")), SHINGLE_WORDS)
        sets = pa.LargeListArray.from_arrays(pa.array(starts, pa.int64()), pa.array(values.view(np.int64))).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("node"), sets], names=["node", "shingles"])


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets whose intersection is at least ``percent`` of their union, by counting shared elements."""
    size = np.array([len(s) for s in sets], dtype=np.int64)
    element, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    _, column, uses = np.unique(element, return_inverse=True, return_counts=True)
    shared = uses > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)  # whole numbers below 2**24 are exact
    width = 4096
    for begin in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [begin, begin + width])
        here = np.zeros((len(sets), min(width, int(shared.sum()) - begin)), dtype=np.float32)
        here[owner[a:b], column[a:b] - begin] = 1
        common += here @ here.T
    both = common.astype(np.int64)
    left, right = np.nonzero(np.triu(100 * both >= percent * (size[:, None] + size[None, :] - both), 1))
    return left, right


def grouped(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle similarity of at least ``percent`` in a hundred; one row out for each row in.

    ``docs`` has ``doc_id`` (a whole number) and ``text``.  The result has ``doc_id``, ``text_key``
    (a checksum of the text, which with the id names the row), ``n_shingles``,
    ``component_id`` (smallest id reachable over links) and ``kept`` (the row's id is its
    component's).  Shingles are five words between ASCII white space, A-Z
    lower-cased; fewer words are one shingle.  Texts without words, null ones too,
    link with nothing.  Documents with equal sets are one node, so copies cost
    nothing.  Repeated rows share their group; a row with a null id belongs to its
    group without naming it.

    Bands propose clusters of documents.  A cluster is cut into blocks.  Documents
    are first compared inside their block, and the groups found there are joined
    through a few documents of each.  Those that are then not in the
    cluster's largest group are compared with the whole cluster.  A group that hangs
    together thus costs in proportion to its size, and no link between groups is lost.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    sketches = saved(rows.mapInArrow(_sketches, "doc_id long, text_key long, n_shingles long, set1 long, set2 long, bands array<bigint>"))
    place = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), "text_key")
    nodes = saved(
        sketches.where("n_shingles > 0")
        .groupBy("set1", "set2")
        .agg(F.min("doc_id").alias("least"), F.min(place).alias("place"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    ).withColumn("node", F.monotonically_increasing_id())
    links = _links(rows, nodes, percent)
    roots = connected(links)
    of = nodes.join(roots, "node", "left").select("set1", "set2", "least", F.coalesce("root", "node").alias("root"))
    smallest = of.groupBy("root").agg(F.min("least").alias("component_id"))
    judged = of.join(smallest, "root").select("set1", "set2", "component_id")
    component = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component_id")), F.col("doc_id"))
    return sketches.drop("bands").join(judged, ["set1", "set2"], "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def _links(rows: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Edges ``a`` - ``b`` that connect the nodes of each group of similar documents."""
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    near = bands.join(shared, "band").where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    members = connected(near).join(nodes.select("node", "place", "n"), "node")
    size = F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).cast("int")
    clusters = members.groupBy("root").agg(size.alias("blocks"))
    members = saved(members.join(clusters, "root").select("root", "node", "place", "blocks"))
    texts = rows.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), "text_key", "text")
    wanted = members.select("node", F.col("place.id").alias("id"), F.col("place.text_key").alias("text_key"))
    found = texts.join(wanted, ["id", "text_key"]).groupBy("node").agg(F.first("text").alias("text"))
    sets = saved(found.mapInArrow(_sets, "node long, shingles array<bigint>").join(members.drop("place"), "node"))

    def compare(unit: pa.Table) -> pa.Table:
        node = unit["node"].to_numpy()
        shingles = unit["shingles"].combine_chunks()
        ends, flat = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        a, b = similar_pairs([flat[x:y] for x, y in zip(ends, ends[1:], strict=False)], percent)
        root = labels(len(node), a, b)
        some = root != np.arange(len(node))
        return pa.table({"a": node[some], "b": node[root[some]]})

    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    inside = saved(sets.withColumn("block", own).groupBy("root", "block").applyInArrow(compare, "a long, b long"))
    large = sets.where("blocks > 1").select("root", "node", "blocks")
    grouped_ = connected(inside.join(large.select(F.col("node").alias("a")), "a", "left_semi")).withColumnRenamed("root", "part")
    parted = saved(large.join(grouped_, "node", "left").withColumn("part", F.coalesce("part", "node")))
    hubs = saved(_hub_links(sets, parted, percent))
    merged = hubs.where("part is not null").select("part", "hub").distinct()
    parted = parted.join(merged, "part", "left").withColumn("part", F.coalesce("hub", "part")).drop("hub")
    inside = inside.unionAll(hubs.select("a", "b"))
    counts = parted.groupBy("root", "part").count()
    main = counts.groupBy("root").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    apart = parted.join(main, "root").where("part != main").select("root", "node")
    rest = apart.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("rest"))
    whole = sets.join(rest, "root").withColumn("block", own)
    all_x = whole.select("root", "node", "shingles", F.explode(F.sequence(F.lit(0), F.col("rest") - 1)).alias("x"), F.col("block").alias("y"))
    apart_sets = whole.join(apart.select("node"), "node", "left_semi").withColumn("x", F.pmod(F.xxhash64("node", F.lit(1)), F.col("rest")).cast("int"))
    all_y = apart_sets.select("root", "node", "shingles", "x", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("y"))
    units = all_x.unionAll(all_y)
    across = units.groupBy("root", "x", "y").applyInArrow(compare, "a long, b long")
    return inside.unionAll(across)


def _hub_links(sets: DataFrame, parted: DataFrame, percent: int) -> DataFrame:
    """Links between the largest group found inside a block and those of other blocks.

    A few documents of every group meet a few of the largest one, its hub.  Groups of near copies thus
    become one before anything is compared with a whole cluster.  Besides each link's ends, rows have the
    ``part`` that joins the ``hub``, if one does.
    """

    def compare(unit: pa.Table) -> pa.Table:
        node, part, hub = (unit[c].to_numpy() for c in ("node", "part", "hub"))
        shingles = unit["shingles"].combine_chunks()
        ends, flat = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        root = labels(len(node), *similar_pairs([flat[x:y] for x, y in zip(ends, ends[1:], strict=False)], percent))
        some = root != np.arange(len(node))
        joins = np.isin(root, root[part == hub]) & (part != hub)
        either = some | joins
        return pa.table({"a": node[either], "b": node[root[either]], "part": pa.array(part[either], mask=~joins[either]), "hub": hub[either]})

    sizes = parted.groupBy("root", "part").count().where("count > 1")
    hub = sizes.groupBy("root").agg(F.max_by("part", F.struct("count", "part")).alias("hub"))
    nth = F.row_number().over(Window.partitionBy("root", "part").orderBy(F.xxhash64("node"), "node"))
    few = parted.select("root", "node", "part").withColumn("nth", nth).where(F.col("nth") <= HUB_DOCUMENTS)
    few = few.join(sizes.select("part"), "part", "left_semi").join(hub, "root").withColumn("own", F.col("part") == F.col("hub"))
    few = few.where(F.col("own") | (F.col("nth") <= PROBES))
    units = few.where("not own").groupBy("root").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS * 4).cast("int").alias("units"))
    dealt = few.join(units, "root").withColumn("all", F.sequence(F.lit(0), F.col("units") - 1))
    mine = F.array(F.pmod(F.xxhash64("node"), F.col("units")).cast("int"))
    dealt = saved(dealt.select("node", "root", "part", "hub", F.explode(F.when(F.col("own"), F.col("all")).otherwise(mine)).alias("unit")))
    if dealt.count() <= SENT_ROWS:  # the sets then stay where they are
        dealt = F.broadcast(dealt)
    met = dealt.join(sets.select("node", "shingles"), "node")
    return met.groupBy("root", "unit").applyInArrow(compare, "a long, b long, part long, hub long")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents at a similarity of 0.85."""
    return grouped(table(spark, tables_dir, "documents"), 85).drop("text_key")


def one_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without those whose group has a smaller id.

    Rows with the same id and text are one document and become one row.  Documents
    without words link with nothing and stay.
    """
    stay = grouped(docs, percent).where("kept").select(F.col("doc_id").alias("stay_id"), F.col("text_key").alias("stay_key")).distinct()
    rows = docs.withColumn("stay_key", F.xxhash64("text"))
    same = rows["doc_id"].eqNullSafe(stay["stay_id"]) & (rows["stay_key"] == stay["stay_key"])
    return rows.join(stay, same, "left_semi").dropDuplicates(["doc_id", "stay_key"]).drop("stay_key")
