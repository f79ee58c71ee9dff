"""Pack tokenised documents into fixed-length sequences by cutting-stock column generation.

Every document is cut into full sequences and one remainder. The remainders'
length histogram has a bounded number of entries, so a linear program over it
is solved on the driver: its columns are patterns of lengths that fit in one
sequence, and a knapsack dynamic program finds the column to add. Rounded
patterns are then dealt to the documents by their rank within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.llm.bpe import encoder_for
from tablecheck.llm.words import row_blocks, text_bytes
from tablecheck.sources.storage import stored

#: Entries of the length histogram at most; lengths are rounded up to it.
CLASSES = 128
#: Pieces shorter than this many classes are bundled up to half a sequence, or rounding would fill much of it.
SHORT = 8


def _best_pattern(value: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Knapsack over sizes 1..room with repeats: the pattern with the largest total value."""
    best, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for c in range(1, room + 1):
        total = value[:c] + best[c - 1 :: -1] if c < room + 1 else value
        k = int(np.argmax(total))
        if total[k] > 0:
            best[c], last[c] = total[k], k + 1
        if best[c - 1] >= best[c]:
            best[c], last[c] = best[c - 1], 0
    pattern, c = np.zeros(room, np.int64), room
    while c > 0:
        if last[c]:
            pattern[last[c] - 1] += 1
            c -= last[c]
        else:
            c -= 1
    return float(best[room]), pattern


def cutting_patterns(demand: np.ndarray, max_columns: int = 20_000) -> list[tuple[int, np.ndarray]]:
    """(times, pieces of each size) that cover ``demand[size - 1]`` pieces exactly; a sequence has room len(demand)."""
    room = len(demand)
    sizes = np.flatnonzero(demand) + 1
    if not len(sizes):
        return []
    # Start with one pattern for each size, which repeats it; its inverse basis is diagonal.
    columns = np.diag(room // sizes).astype(float)
    inverse = np.diag(1 / (room // sizes))
    wanted = demand[sizes - 1].astype(float)
    times = inverse @ wanted
    for _ in range(max_columns):
        price = np.ones(len(sizes)) @ inverse
        value = np.full(room, -1.0)
        value[sizes - 1] = price
        gain, pattern = _best_pattern(value, room)
        if gain <= 1 + 1e-7:
            break
        column = pattern[sizes - 1].astype(float)
        change = inverse @ column
        out = np.flatnonzero(change > 1e-9)
        leave = out[np.argmin(times[out] / change[out])]
        step = times[leave] / change[leave]
        times -= step * change
        times[leave] = step
        np.maximum(times, 0, out=times)
        columns[:, leave] = column
        row = inverse[leave] / change[leave]
        inverse -= np.outer(change, row)
        inverse[leave] = row
    left, plan = demand.copy(), []
    for k in np.argsort(-times, kind="stable"):
        pattern = np.zeros(room, np.int64)
        pattern[sizes - 1] = np.round(columns[:, k]).astype(np.int64)
        used = pattern > 0
        n = min(int(times[k] + 1e-6), int((left[used] // pattern[used]).min()))
        if n > 0:
            plan.append((n, pattern))
            left = left - n * pattern
    # The few pieces that rounding leaves: each goes into the fullest open sequence that has room, longest first.
    opened: list[list] = []
    for size in range(room, 0, -1):
        for _ in range(int(left[size - 1])):
            fits = [x for x in opened if x[0] >= size]
            if fits:
                spot = min(fits, key=lambda x: x[0])
            else:
                opened.append(spot := [room, np.zeros(room, np.int64)])
            spot[0] -= size
            spot[1][size - 1] += 1
    return plan + [(1, x[1]) for x in opened]


def _slots(plan: list[tuple[int, np.ndarray]], room: int) -> list[np.ndarray]:
    """For each size: rows (first rank, pieces in a sequence, first sequence) in rank order."""
    slots, rank, sequence = [[] for _ in range(room)], np.zeros(room, np.int64), 0
    for n, pattern in plan:
        for k in np.flatnonzero(pattern):
            slots[k].append((rank[k], pattern[k], sequence))
            rank[k] += n * pattern[k]
        sequence += n
    return [np.array(x, np.int64).reshape(-1, 3) for x in slots]


def pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Each document cut into pieces of ``length`` ids and a remainder, with its size class and its rank in the task.

    Short pieces form bundles, which count as one piece: their members share a class and a rank.
    """
    unit = -(-length // CLASSES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, seen = encoder_for(tokenizer), TaskContext.get().partitionId(), np.zeros(-(-length // unit), np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for lo, hi in row_blocks(offsets, 2 << 20):
                ids, rows = encoder.encode(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
                out, bundle = [], []

                def place(members: list[tuple]) -> None:
                    kind = -(-sum(m[2] for m in members) // unit)
                    out.extend((*m, kind, seen[kind - 1]) for m in members)
                    seen[kind - 1] += 1

                for k in range(hi - lo):
                    own = np.append(ids[rows[k] : rows[k + 1]], end_id).astype("<u4")
                    for start in range(0, len(own), length):
                        piece = own[start : start + length]
                        row = (lo + k, start, len(piece), zlib.crc32(piece.tobytes()), len(own))
                        if len(piece) >= SHORT * unit:
                            place([row])
                            continue
                        if bundle and held + len(piece) > length // 2:
                            place(bundle)
                            bundle = []
                        held = len(piece) + (held if bundle else 0)
                        bundle.append(row)
                if bundle:
                    place(bundle)
                row, *rest = (np.array(x, np.int64) for x in zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), *map(pa.array, rest), pa.array(np.full(len(row), part, np.int64))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "kind", "nth", "part"],
                )

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, kind long, nth long, part long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Places of all documents' tokens in sequences of at most ``length`` ids, a row for each piece of a document.

    A document is its text's ids by the tokenizer file ``tokenizer`` and then
    ``end_id``; null and empty texts are just that id. Returns doc_id, start
    (ids before the piece in its document), length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id and offset in the
    sequence. Repeated rows are packed each for itself; null doc_ids stay null.
    """
    spark = docs.sparkSession
    cut = stored(pieces(docs, tokenizer, length, end_id))
    room = -(-length // -(-length // CLASSES))
    tally = cut.groupBy("kind", "part").agg((F.max("nth") + 1).alias("n"))
    demand = np.zeros(room, np.int64)
    for r in tally.groupBy("kind").agg(F.sum("n").alias("n")).collect():
        demand[r.kind - 1] = r.n
    slots = spark.sparkContext.broadcast(_slots(cutting_patterns(demand), room))
    earlier = Window.partitionBy("kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = tally.select("kind", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = cut.join(before, ["kind", "part"]).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "kind", (F.col("before") + F.col("nth")).alias("rank"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, rank = (np.asarray(batch.column(c)) for c in ("kind", "rank"))
            sequence = np.zeros(len(kind), np.int64)
            for k in np.unique(kind):
                own, table = np.flatnonzero(kind == k), slots.value[k - 1]
                first, many, start = table[np.searchsorted(table[:, 0], rank[own], side="right") - 1].T
                sequence[own] = start + (rank[own] - first) // many
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence)], [*batch.schema.names[:5], "sequence_id"])

    kinds = ", ".join(f"{c} {t}" for c, t in ranked.dtypes[:5])
    dealt = ranked.mapInArrow(deal, f"{kinds}, sequence_id long")
    above = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("offset", F.coalesce(F.sum("length").over(above), F.lit(0)))
