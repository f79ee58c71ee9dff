"""Near-duplicate texts by exact Jaccard similarity of their word shingles: a grouped prefix join.

Two sets whose Jaccard similarity reaches the threshold share an element among
the first few of each, under any common order of the elements. The order here
puts rare shingles first, by counts over the whole corpus held in a table of
fixed size, so a passage in many texts seldom makes them candidates.

* Texts with equal shingle sets are collapsed into one set.
* Sets with equal size and prefix form a group; groups are joined by the first
  prefix element that they share and filtered by size and by how many elements
  their prefixes share, then expanded to their sets and verified.
* Large families of near copies never meet pair by pair: first every set is
  verified against one leader per shared element, and a shared element whose
  sets are already connected needs no further comparison.

Only connections are returned, not all pairs, so the output stays linear.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.words import row_blocks, shingle_hashes, text_bytes, word_hashes
from tablecheck.operators.components import linked_components
from tablecheck.sources.storage import stored

#: Counters in the table of shingle counts; they are sent in BLOCKS pieces.
COUNTERS = 1 << 20
BLOCKS = 16
#: Bits in the table that tells which texts are compared (8 MB), and in each row of it.
SLOTS, ROW = 1 << 26, 1 << 15
#: Rounds of comparing with a leader before the remaining pairs are compared.
LEADER_ROUNDS = 2
#: Elements before a shared one that tell whether two groups have met already.
BEFORE = 4
#: What the join knows of a set: its size, the last element of its prefix and the prefix's length.
ABOUT = ("n", "last", "p")


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and distinct shingle hashes of each text."""
    data, offsets = text_bytes(column)
    for lo, hi in row_blocks(offsets):
        hashes, rows = word_hashes(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        for k in range(hi - lo):
            yield lo + k, np.unique(shingle_hashes(hashes[rows[k] : rows[k + 1]], size))


def _added(parts: DataFrame, by: list[str]) -> DataFrame:
    def add(tables: pa.Table) -> pa.Table:
        total = np.zeros(COUNTERS // BLOCKS, np.int64)
        for x in tables.column("counts").to_pylist():
            total += np.frombuffer(x, np.uint32)
        first = {c: tables.column(c)[:1] for c in ("block", "part")}
        return pa.table(first | {"counts": pa.array([np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()], pa.binary())})

    return parts.groupBy(*by).applyInArrow(add, "block int, part int, counts binary")


def rarity_table(texts: DataFrame, size: int) -> np.ndarray:
    """Rank by frequency (0: rarest) of the counter that each shingle hash falls into, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, hashes in shingle_sets(batch.column(0), size):
                np.add.at(total, (hashes & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
        part = TaskContext.get().partitionId()
        pieces = [x.tobytes() for x in total.astype(np.uint32).reshape(BLOCKS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array([part] * BLOCKS, pa.int32()), pa.array(pieces, pa.binary())], ["block", "part", "counts"])

    parts = texts.select("text").mapInArrow(count, "block int, part int, counts binary")
    # Two levels, so that no task adds up more than about the square root of the number of tasks.
    width = max(1, int(texts.rdd.getNumPartitions() ** 0.5))
    rows = _added(_added(parts.withColumn("part", (F.col("part") % width).cast("int")), ["block", "part"]), ["block"]).collect()
    total = np.zeros(COUNTERS, np.int64).reshape(BLOCKS, -1)
    for r in rows:
        total[r.block] = np.frombuffer(r.counts, np.uint32)
    return np.minimum(255, np.round(8 * np.log2(1 + total.ravel()))).astype(np.uint8)


def ordered(hashes: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The set's elements as signed 64-bit numbers in the common order: rarity first, then hash."""
    rank = rarity[(hashes & np.uint64(len(rarity) - 1)).astype(np.int64)].astype(np.uint64)
    return np.sort(((rank << np.uint64(55)) | (hashes >> np.uint64(9))).astype(np.int64))


def _needed(n: int, percent: int) -> int:
    return -(-percent * n // 100)


def _slot(column: str):
    return F.pmod(F.xxhash64(column), F.lit(SLOTS)).cast("int")


def text_sets(texts: DataFrame, rarity, size: int, percent: int, whole: bool, wanted=None) -> DataFrame:
    """``texts(doc_id, text)`` -> size, digest and prefix (or all) of each text's shingle set.

    With ``wanted``, only texts whose doc_id falls into one of its places are read.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rarity.value
        for batch in batches:
            if wanted is not None:
                slot = np.asarray(batch.column(2))
                batch = batch.filter(pa.array((wanted.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)))
            ids, text = batch.column(0), batch.column(1)
            data = text_bytes(text)[1]
            for lo, hi in row_blocks(data):
                n, digest, digest2, first = [], [], [], []
                for _, hashes in shingle_sets(text.slice(lo, hi - lo), size):
                    items = ordered(hashes, table)
                    n.append(len(items))
                    digest.append(int(np.bitwise_xor.reduce(hashes).view(np.int64)) if len(items) else 0)
                    digest2.append(int(hashes.sum(dtype=np.uint64).view(np.int64)) if len(items) else 0)
                    first.append(items if whole else items[: len(items) - _needed(len(items), percent) + 1] if len(items) else items)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(lo, hi - lo), pa.array(n, pa.int64()), pa.array(digest, pa.int64()), pa.array(digest2, pa.int64()), pa.array(first, pa.list_(pa.int64()))],
                    ["doc_id", "n", "d1", "d2", "items"],
                )

    kind = dict(texts.dtypes)["doc_id"]
    columns = ["doc_id", "text"] if wanted is None else ["doc_id", "text", _slot("doc_id")]
    return texts.select(*columns).mapInArrow(build, f"doc_id {kind}, n long, d1 long, d2 long, items array<long>")


def _whole_sets(texts: DataFrame, ids: DataFrame, sizes: DataFrame, rarity, size: int, percent: int) -> DataFrame:
    """``(doc_id, items)`` for ``ids(doc_id)``. A table of fixed size lets most other texts pass unread and unshuffled."""
    slots = ids.select(_slot("doc_id").alias("slot"))
    rows = slots.groupBy(F.expr(f"slot div {ROW}").cast("int").alias("row")).agg(F.bitmap_construct_agg((F.col("slot") % ROW).cast("long")).alias("bits"))
    table = np.zeros((SLOTS // ROW, ROW // 8), np.uint8)
    for r in rows.collect():
        table[r.row] = np.frombuffer(r.bits, np.uint8)
    table = table.ravel()
    wanted = texts.sparkSession.sparkContext.broadcast(table)
    sets = text_sets(texts, rarity, size, percent, whole=True, wanted=wanted)
    return stored(sets.join(ids.join(sizes.select(F.col("id").alias("doc_id"), "n"), "doc_id"), ["doc_id", "n"], "left_semi").select("doc_id", "items"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs(a, b, ...)`` whose sets are similar enough."""
    one, two = (sets.select(F.col("doc_id").alias(c), F.col("items").alias(f"i{c}")) for c in "ab")
    common = F.size(F.array_intersect("ia", "ib"))
    union = F.size("ia") + F.size("ib") - common
    return pairs.join(one, "a").join(two, "b").where(100 * common >= percent * union).select(*pairs.columns)


def _close(a: str, b: str, percent: int):
    """Sizes of similar sets can't differ more than this."""
    return (100 * F.least(a, b) >= percent * F.greatest(a, b))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs(doc_id, text, ...)`` -> ``(doc_id, n_shingles, component_id)``, a row for each row.

    Texts are linked when ``100 * intersection >= percent * union`` of their
    sets of ``size``-word shingles; ``component_id`` is the smallest doc_id
    reachable by links. A text with fewer words is one shingle. Null, empty
    and blank texts have no shingles and no links. Rows with a null doc_id
    keep a null component_id and link with nothing. Rows that share a doc_id
    count as linked with each other. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    rarity = spark.sparkContext.broadcast(rarity_table(texts, size))
    sets = stored(text_sets(texts, rarity, size, percent, whole=False))
    full = sets.where((F.col("n") > 0) & F.col("doc_id").isNotNull())

    # One set for each group of equal texts; the smallest doc_id stands for it.
    key = ["n", "d1", "d2"]
    classes = full.groupBy(*key).agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"))
    classes = stored(classes)
    copied = full.select("doc_id", *key).join(classes.where("copies > 1"), key).select(F.col("rep").alias("src"), F.col("doc_id").alias("dst"))
    distinct = full.join(classes.select(F.col("rep").alias("doc_id"), *key), ["doc_id", *key], "left_semi").dropDuplicates(["doc_id", *key])

    # Only elements of two sets or more can link any. Sets with equal size and prefix are one group.
    entries = distinct.select(F.col("doc_id").alias("id"), F.explode("items").alias("item"))
    several = entries.groupBy("item").agg(F.count("*").alias("sets")).where("sets > 1").select("item")
    shared = stored(entries.join(several, "item"))
    about = full.select("doc_id", *key, F.xxhash64("n", "items").alias("g"), F.element_at("items", -1).alias("last"), F.size("items").alias("p"))
    about = about.join(classes.select(F.col("rep").alias("doc_id"), *key), ["doc_id", *key], "left_semi").select(F.col("doc_id").alias("id"), "g", *ABOUT).distinct()
    sizes = stored(about.join(shared.groupBy("id").agg(F.count("*").alias("weight")), "id"))

    links = copied
    if not shared.isEmpty():
        found = _linked_sets(texts, shared, sizes, rarity, size, percent)
        links = links.unionByName(found)
    components = linked_components(links)
    return (
        sets.select("doc_id", F.col("n").alias("n_shingles"))
        .join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def _enough(percent: int, k):
    """Whether sets 1 and 2 can be similar that have ``k`` elements in common in their prefixes.

    The prefix that ends first in the common order has met all that the other set
    could share with it, so only the elements behind it can add to ``k``.
    """
    behind = F.when(F.col("last1") <= F.col("last2"), F.col("n1") - F.col("p1")).otherwise(F.col("n2") - F.col("p2"))
    return (k + behind) * (100 + percent) >= percent * (F.col("n1") + F.col("n2"))


def _side(rows: DataFrame, k: int) -> DataFrame:
    """``rows`` with ``k`` behind the names of all columns but ``item``."""
    return rows.select("item", *(F.col(c).alias(f"{c}{k}") for c in rows.columns if c != "item"))


def _linked_sets(texts: DataFrame, shared: DataFrame, sizes: DataFrame, rarity, size: int, percent: int) -> DataFrame:
    """Links that connect all similar sets.

    ``shared(item, id)`` has the prefix elements found in two sets or more, and ``sizes(id, g, n, last, p, weight)``
    each set's group, size, last prefix element, length of the prefix and number of shared elements.
    """

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs)
        ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        return stored(_verified(pairs, _whole_sets(texts, ids, sizes, rarity, size, percent), percent))

    def met(one: DataFrame, two: DataFrame) -> DataFrame:
        """Pairs of unconnected sets whose prefixes have enough elements in common, with the components they are in."""
        about = [f"{c}{k}" for k in (1, 2) for c in ("id", *ABOUT, "c")]
        both = one.join(two, "item").where((F.col("c1") != F.col("c2")) & _close("n1", "n2", percent))
        return both.groupBy(*about).agg(F.count("*").alias("k")).where(_enough(percent, F.col("k"))).select("id1", "id2", "c1", "c2")

    links = None
    rest = shared.join(sizes, "id").withColumn("c", F.col("id"))
    for turn in range(LEADER_ROUNDS):
        # The set with most shared elements leads first: the source of a family of copies shares all of its own.
        order = F.col("weight") if turn == 0 else F.xxhash64(F.lit(turn), "id")
        leaders = rest.groupBy("item").agg(F.max(F.struct(order.alias("o"), "id", *ABOUT, "c")).alias("l")).select("item", "l.*").drop("o")
        pairs = met(_side(leaders, 1), _side(rest.select("item", "id", *ABOUT, "c"), 2))
        found = similar(pairs.toDF("a", "b", "c1", "c2"))
        new = found.select(F.col("a").alias("src"), F.col("b").alias("dst"))
        links = new if links is None else links.unionByName(new)
        rest = _unconnected(rest, found.select(F.col("c1").alias("src"), F.col("c2").alias("dst")))
        if rest.isEmpty():
            return links
    # What is left: elements shared by sets that aren't connected. Groups meet first, then their members.
    groups = stored(rest.groupBy("g", *ABOUT, "c").agg(F.sort_array(F.collect_set("item")).alias("items")))
    near = _near_groups(groups, percent)
    members = rest.select("id", "g", "c").distinct()
    pairs = (
        near.join(members.toDF("a", "g1", "c1"), ["g1", "c1"]).join(members.toDF("b", "g2", "c2"), ["g2", "c2"])
        .select("a", "b").distinct()
    )
    return links.unionByName(similar(pairs).toDF("src", "dst"))


def _first_meetings(groups: DataFrame, percent: int) -> DataFrame:
    """``(g1, c1, g2, c2)``: groups of different components at the first of ``items`` that they share, seldom at another.

    Variants of one text share many elements. Only before the first do all differ,
    so two groups pass each other where the last few before it have one in common.
    """
    entries = groups.select("g", *ABOUT, "c", "items", F.posexplode("items").alias("at", "item")).select(
        "item", "g", *ABOUT, "c", (F.size("items") - F.col("at")).alias("left"),
        F.slice("items", F.greatest(F.lit(1), F.col("at") + 1 - BEFORE), F.least(F.lit(BEFORE), "at")).alias("before"),
    )
    first = ~F.arrays_overlap("before1", "before2") & _enough(percent, F.least("left1", "left2"))
    apart = (F.col("c1") < F.col("c2")) & _close("n1", "n2", percent)
    return _side(entries, 1).join(_side(entries, 2), "item").where(apart & first).select("g1", "c1", "g2", "c2")


def _near_groups(groups: DataFrame, percent: int) -> DataFrame:
    """``(g1, c1, g2, c2)``: groups of different components whose ``items`` have enough elements in common."""
    one, two = (groups.select(*(F.col(c).alias(f"{c}{k}") for c in groups.columns)) for k in (1, 2))
    both = _first_meetings(groups, percent).distinct().join(one, ["g1", "c1"]).join(two, ["g2", "c2"])
    return both.where(_enough(percent, F.size(F.array_intersect("items1", "items2")))).select("g1", "c1", "g2", "c2")


def _unconnected(shared: DataFrame, links: DataFrame) -> DataFrame:
    """The entries of elements whose sets lie in two components or more, once ``links`` join the components ``c``."""
    joined = linked_components(links).withColumnRenamed("id", "c")
    now = stored(shared.join(joined, "c", "left").withColumn("c", F.coalesce("component", "c")).drop("component"))
    apart = now.groupBy("item").agg(F.min("c").alias("lo"), F.max("c").alias("hi")).where("lo != hi").select("item")
    return stored(now.join(apart, "item", "left_semi"))
