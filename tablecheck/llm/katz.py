"""Log-probabilities of texts under an n-gram model with Katz backoff.

A word is predicted from the words before it. A seen n-gram has its discounted
share; an unseen one the context's backoff weight times the probability after
the context without its first word, and so on down to the word's own.

Counts are kept in partitions, never in one place. Tasks exchange them as
packed arrays, one for each block of texts and partition, in which an n-gram is
listed once with the texts it occurs in. N-grams are dealt by the last word of
their context. A partition then has all n-grams of every longer context with
that last word too, so that exactly normalised backoff weights of all orders
and the texts' scores are computed there together.

The same exchange is read twice. First each partition tells how many n-grams
occur once, twice and so on, from which the Good-Turing discounts follow, and
which counts it lacks; then it computes the scores.

A few contexts can be so frequent that one partition would hold much of the
text. Their n-grams are dealt by the next longer context instead, and at last
by all their words. They are counted beforehand, and the backoff weights are
put together from the partitions' sums. Tasks know the largest counts of words
and such n-grams; only for the others do partitions ask.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.words import mix, row_blocks, text_bytes, word_hashes
from tablecheck.sources.storage import new_output_dir, stored, write_and_read

#: Counts above this one are not discounted.
RELIABLE = 5
#: Added to a word's count in its own probability.
ADDED = 0.1
#: A context with this share of a partition's tokens is spread.
FREQUENT = 1 / 2
#: Words and n-grams whose counts all tasks know, at most.
COMMON = 1 << 19
#: Tokens that a partition aims at, and bytes of text that tasks take together, both for pairs of words; longer n-grams need more memory for each.
PARTITION, TEXTS = 1_500_000, 6 << 20
#: The token that ends each text, and is the context of its first word.
END = np.uint64(0)


def _packed(x: np.ndarray, kind: str = "<u4") -> bytes:
    """Compressed numbers, after how many they are. First bytes go together, then second ones: those of small numbers are mostly zero."""
    planes = np.ascontiguousarray(x.astype(kind).view(np.uint8).reshape(len(x), -1).T) if len(x) else b""
    return len(x).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if len(x) else b"")


def _read(x: bytes, kind: str = "<u4") -> np.ndarray:
    n, width = int.from_bytes(x[:8], "little"), np.dtype(kind).itemsize
    if not n:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(x[8:], n * width, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def _all(table: pa.Table, column: str, kind: str = "<u4") -> np.ndarray:
    """The numbers packed in all rows of a column."""
    return np.concatenate([np.zeros(0, kind), *(_read(x, kind) for x in table.column(column).to_pylist() if x is not None)])


def _tokens(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """doc_id and training flag of each block's rows, their tokens, and the row of each token."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        learnt = np.asarray(batch.column(2).fill_null(False))
        for lo, hi in row_blocks(offsets, 2 * TEXTS // order):
            for a in range(lo, hi, 65536):  # rows are numbered with 16 bits
                b = min(hi, a + 65536)
                words, rows = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                size = np.diff(rows) + 1
                out = np.full(len(words) + b - a, END, np.uint64)
                end = np.zeros(len(out), bool)
                end[np.cumsum(size) - 1] = True
                out[~end] = words
                yield batch.column(0).slice(a, b - a), learnt[a:b], out, np.repeat(np.arange(b - a), size)


def _find(table: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether the sorted table has each value, and where."""
    if not len(table):
        return np.zeros(len(x), bool), np.zeros(len(x), np.int64)
    at = np.minimum(np.searchsorted(table, x), len(table) - 1)
    return table[at] == x, at


def _gram(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Hash of a context and the token after it; it names the longer context that they form, too."""
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + token + np.uint64(0xC2B2AE3D27D4EB4F))


def _history(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """The order - 1 tokens before each token, nearest first; before a text there is only END (0)."""
    out = []
    for k in range(1, order):
        before = np.zeros_like(tokens)
        before[k:] = tokens[:-k]
        if out:
            before[out[-1] == 0] = 0
        out.append(before)
    return out


def _contexts(history: list[np.ndarray]) -> list[np.ndarray]:
    """Hashes of the last one, two, ... tokens before each token. Where the text has no more, the longer equals the shorter."""
    out = []
    for k in range(len(history)):
        context = history[k]
        for token in reversed(history[:k]):
            context = np.where(token == END, END, _gram(context, token))
        out.append(context)
    return out


def _place(contexts: list[np.ndarray], tokens: np.ndarray, frequent: np.ndarray, parts: int) -> np.ndarray:
    """Partition of each n-gram: by its shortest context that isn't frequent, or by the whole."""
    key = _gram(contexts[-1], tokens)
    for context in reversed(contexts):
        key = np.where(_find(frequent, context)[0], key, context)
    return ((key >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)


def _slices(part: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Rows of each partition that has any; ``part`` is sorted."""
    at = np.searchsorted(part, np.arange(parts + 1))
    yield from ((p, slice(at[p], at[p + 1])) for p in range(parts) if at[p] < at[p + 1])


def _key(columns: list[np.ndarray], n: int) -> np.ndarray:
    """A number for each row of ``columns``, whose values are below ``n``: equal for equal rows, and sorted like them."""
    key, top = columns[0].astype(np.int64), n
    for column in columns[1:]:
        if top * n >= 1 << 63:
            names, key = np.unique(key, return_inverse=True)
            top = len(names)
        key, top = key * n + column, top * n
    return key


def _starts(x: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    new = np.ones(len(x), bool)
    new[1:] = x[1:] != x[:-1]
    return np.flatnonzero(new)


def _repeats(n: np.ndarray) -> np.ndarray:
    """How many n-grams occur 0, 1, ... RELIABLE + 1 times, and more often."""
    return np.bincount(np.minimum(n, RELIABLE + 2), minlength=RELIABLE + 3)


def gram_counts(texts: DataFrame, length: int, contexts: np.ndarray, parts: int) -> DataFrame:
    """How often the training texts have each word, or each n-gram of a length after one of ``contexts``: packed, a row for each partition.

    ``repeats`` counts them by how often they occur, ``sizes`` by the bits of that number.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, learnt, tokens, row in _tokens(batches, max(2, length)):
            use = learnt[row]
            if length > 1:
                before = _contexts(_history(tokens, length))
                use &= _find(contexts, before[-1])[0]
                if length > 2:
                    use &= before[-1] != before[-2]
                grams = _gram(before[-1][use], tokens[use])
            else:
                grams = tokens[use]
            words, n = np.unique(grams, return_counts=True)
            part = (words % np.uint64(parts)).astype(np.int64)
            by = np.argsort(part, kind="stable")
            words, n = words[by], n[by]
            rows = [(p, _packed(words[s], "<u8"), _packed(n[s])) for p, s in _slices(part[by], parts)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["part", "words", "counts"])

    def add(group: pa.Table) -> pa.Table:
        words, n = _all(group, "words", "<u8"), _all(group, "counts").astype(np.int64)
        by = np.argsort(words)
        words, n = words[by], n[by]
        first = _starts(words)
        words, n = words[first], np.add.reduceat(n, first)
        return pa.table({
            "part": group.column("part")[:1], "words": [_packed(words, "<u8")], "counts": [_packed(n, "<i8")], "tokens": pa.array([int(n.sum())], pa.int64()), "distinct": pa.array([len(words)], pa.int64()),
            "repeats": pa.array([_repeats(n).tolist()], pa.list_(pa.int64())), "sizes": pa.array([np.bincount(np.frexp(n)[1], minlength=64).tolist()], pa.list_(pa.int64())),
        })

    sent = texts.mapInArrow(count, "part long, words binary, counts binary")
    return sent.groupBy("part").applyInArrow(add, "part long, words binary, counts binary, tokens long, distinct long, repeats array<long>, sizes array<long>")


def _at_least(counts: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The sorted words or n-grams with a count of ``least`` or more, and their counts."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words, n = _read(words, "<u8"), _read(n, "<i8")
                yield pa.RecordBatch.from_arrays([pa.array([_packed(words[n >= least], "<u8")]), pa.array([_packed(n[n >= least], "<i8")])], ["words", "counts"])

    rows = counts.select("words", "counts").mapInArrow(keep, "words binary, counts binary").collect()
    words, n = (np.concatenate([np.zeros(0, kind), *(_read(r[k], kind) for r in rows)]) for k, kind in enumerate(("<u8", "<i8")))
    by = np.argsort(words)
    return words[by], n[by]


def _added_up(counts: DataFrame, column: str, length: int) -> np.ndarray:
    return np.array([x or 0 for x in counts.agg(*(F.sum(F.col(column)[k]) for k in range(length))).head()], np.int64)


#: What a block of texts sends to each partition. The last four tell of the texts themselves and go to one partition.
GRAM_SCHEMA = "target long, block long, texts long, known binary, others binary, grams binary, times binary, learnt binary, rows binary, docs array<long>, base_score binary, n_tokens binary, n_known binary"


def _sent_grams(texts: DataFrame, order: int, frequent: np.ndarray, common, total: float, parts: int) -> DataFrame:
    """Each block's distinct n-grams for each partition, with the texts that they occur in."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table, counts = common.value
        for block, (docs, learnt, tokens, row) in enumerate(_tokens(batches, order), TaskContext.get().partitionId() << 32):
            names, word = np.unique(tokens, return_inverse=True)
            history = _history(word, order)
            contexts = _contexts([names[h] for h in history])
            part = _place(contexts, tokens, frequent, parts)
            del contexts, tokens
            known, at = _find(table, names)
            # What is known of each text already: words with common counts.
            value = np.where(known, np.log10((counts[at] + ADDED) / total), 0.0) if len(table) else np.zeros(len(names))
            own = [docs.cast(pa.int64()).to_pylist(), _packed(np.bincount(row, value[word], len(docs)), "<f8"), _packed(np.bincount(row, minlength=len(docs))), _packed(np.bincount(row, known[word], len(docs)))]
            key = _key([*history, word], len(names))
            by = np.argsort(key)
            by = by[np.argsort(part[by].astype(np.min_scalar_type(parts)), kind="stable")]
            key, part, row = key[by], part[by], row[by]
            place = np.zeros(len(names), np.int64)
            for p, s in _slices(part, parts):
                first = _starts(key[s])
                grams = np.concatenate([x[by[s][first]] for x in (word, *history)])
                used = np.sort(grams)
                used = used[_starts(used)]
                usual, others = used[known[used]], used[~known[used]]
                place[usual], place[others] = np.arange(len(usual)), np.arange(len(usual), len(used))
                values = [
                    p, block, len(docs), _packed(np.diff(at[usual], prepend=0)), _packed(names[others], "<u8"), _packed(place[grams]), _packed(np.diff(first, append=len(key[s]))),
                    _packed(np.add.reduceat(learnt[row[s]].astype(np.int64), first)), _packed(row[s], "<u2"), *own,
                ]
                own = [None] * len(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], pa.int64() if k < 3 else pa.list_(pa.int64()) if k == 9 else pa.binary()) for k, v in enumerate(values)], [c.split()[0] for c in GRAM_SCHEMA.split(", ")]
                )

    return texts.mapInArrow(send, GRAM_SCHEMA)


def _distinct(grams: pa.Table, order: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A partition's distinct n-grams (the word, then those before it), how often each was learnt, and which n-gram each listed one is."""
    words, columns, n = [], [], 0
    for known, others, listed in zip(*(grams.column(c).to_pylist() for c in ("known", "others", "grams")), strict=True):
        words += [common[np.cumsum(_read(known), dtype=np.int64)], _read(others, "<u8")]
        columns.append(_read(listed).reshape(order, -1) + np.int64(n))
        n += len(words[-2]) + len(words[-1])
    names, place = np.unique(np.concatenate(words), return_inverse=True)
    columns = place[np.concatenate(columns, axis=1)]
    _, first, at = np.unique(_key([*columns[1:], columns[0]], len(names)), return_index=True, return_inverse=True)
    return names[columns[:, first]], np.bincount(at, _all(grams, "learnt"), len(first)).astype(np.int64), at


def _lengths(columns: np.ndarray, count: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length from 2: the n-grams that have one, their context, and all distinct ones of them: hash, count, an n-gram that ends so, and place."""
    contexts = _contexts(list(columns[1:]))
    for k, context in enumerate(contexts):
        # Where the text has no longer context, the shorter one's value stays.
        use = np.flatnonzero(context != contexts[k - 1]) if k else np.arange(len(context))
        key, one, which = np.unique(_gram(context[use], columns[0][use]), return_index=True, return_inverse=True)
        yield use, context, key, np.bincount(which, count[use], len(key)).astype(np.int64), use[one], which


def _answers(grams: DataFrame, counts: DataFrame, order: int, frequent: np.ndarray, common, parts: int) -> DataFrame:
    """(target, words, counts, repeats): the less common counts that each partition of n-grams needs, of words and of n-grams after frequent contexts.

    ``repeats`` adds up to how many of all other n-grams occur once, twice and so on, for each length.
    """

    def ask(group: pa.Table) -> pa.Table:
        table = common.value[0]
        columns, count, _ = _distinct(group, order, table)
        asked, repeats = [columns[0]], []
        for _, context, key, n, one, _ in _lengths(columns, count):
            spread = _find(frequent, context[one])[0]
            repeats += _repeats(n[~spread]).tolist()
            asked.append(key[spread])
        words = np.sort(np.concatenate(asked))
        words = words[_starts(words)]
        words = words[~_find(table, words)[0]]
        target = group.column("target")[0].as_py()
        home = (words % np.uint64(parts)).astype(np.int64)
        by = np.argsort(home, kind="stable")
        rows = [(p, target, _packed(words[by][s], "<u8"), None) for p, s in _slices(home[by], parts)]
        rows.append((target, target, _packed(words[:0], "<u8"), repeats))
        kinds = {"part": pa.int64(), "target": pa.int64(), "words": pa.binary(), "repeats": pa.list_(pa.int64())}
        return pa.table({c: pa.array(x, kind) for (c, kind), x in zip(kinds.items(), zip(*rows, strict=True), strict=True)})

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        words, n = _all(known, "words", "<u8"), _all(known, "counts", "<i8")
        by = np.argsort(words)
        words, n = words[by], n[by]
        repeats = np.sum([np.zeros((order - 1) * (RELIABLE + 3), np.int64), *(x for x in asked.column("repeats").to_pylist() if x is not None)], axis=0).tolist()
        rows = {t: (t, None, None, repeats) for t in range(parts)} if any(repeats) else {}
        for t, x in zip(asked.column("target").to_pylist(), asked.column("words").to_pylist(), strict=True):
            wanted = _read(x, "<u8")
            if len(wanted):
                found, at = _find(words, wanted)
                rows[t] = (t, x, _packed(np.where(found, n[at], 0) if len(n) else at, "<i8"), repeats)
        kinds = {"target": pa.int64(), "words": pa.binary(), "counts": pa.binary(), "repeats": pa.list_(pa.int64())}
        return pa.table({c: pa.array([r[k] for r in rows.values()], kind) for k, (c, kind) in enumerate(kinds.items())})

    asked = grams.groupBy("target").applyInArrow(ask, "part long, target long, words binary, repeats array<long>")
    known = counts.select("part", "words", "counts")
    return asked.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(answer, "target long, words binary, counts binary, repeats array<long>")


def discounts(n: np.ndarray) -> np.ndarray:
    """Factor for each count from 0 to RELIABLE + 1 (the last stands for all above), by Good-Turing; ``n`` n-grams have each count.

    Where too few n-grams have some count for a proper estimate, half an occurrence is taken off.
    """
    out = np.ones(RELIABLE + 2)
    common = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1.0
    for r in range(1, RELIABLE + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return out


#: What a partition of n-grams returns: packed sums for the texts of each block, and its share of spread contexts' weights.
SENT = {
    "block": pa.int64(), "docs": pa.list_(pa.int64()), "own_base": pa.binary(), "n_tokens": pa.binary(), "own_known": pa.binary(),
    "used": pa.binary(), "score": pa.binary(), "base_score": pa.binary(), "n_known": pa.binary(), "wait_row": pa.binary(), "wait_context": pa.binary(), "wait_n": pa.binary(),
    "context": pa.int64(), "taken": pa.float64(), "theirs": pa.float64(),
}
SENT_SCHEMA = ", ".join(f"{c} {({pa.int64(): 'long', pa.float64(): 'double', pa.binary(): 'binary'}).get(t, 'array<long>')}" for c, t in SENT.items())
SUM_SCHEMA = "doc_id long, context long, score double, base_score double, n_tokens long, n_known long, taken double, theirs double"


def _added(group: pa.Table) -> pa.Table:
    """Sums of a block's texts over all partitions, and (text, context) counts that wait for a weight."""
    schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.float64()) for c in SUM_SCHEMA.split(", ")])
    if group.column("block")[0].as_py() is None:
        return pa.concat_tables([group.select(["context", "taken", "theirs"]), schema.empty_table()], promote_options="default").select(schema.names)
    docs = group.column("docs").combine_chunks().flatten()
    used = np.concatenate([np.cumsum(_read(x), dtype=np.int64) for x in group.column("used").to_pylist()])
    total = lambda c, kind: np.bincount(used, _all(group, c, kind), len(docs))
    own = {
        "doc_id": docs, "score": total("score", "<f8"), "base_score": _all(group, "own_base", "<f8") + total("base_score", "<f8"),
        "n_tokens": _all(group, "n_tokens").astype(np.int64), "n_known": _all(group, "own_known") + total("n_known", "<u4").astype(np.int64),
    }
    key, which = np.unique(np.stack([_all(group, "wait_row").astype(np.int64), _all(group, "wait_context").astype(np.int64)]), axis=1, return_inverse=True)
    wait = {"doc_id": docs.take(pa.array(key[0])), "context": key[1], "n_tokens": np.bincount(which.ravel(), _all(group, "wait_n"), key.shape[1]).astype(np.int64)}
    return pa.concat_tables([pa.table(own), pa.table(wait), schema.empty_table()], promote_options="default").select(schema.names)


def _scored(order: int, repeats: np.ndarray, frequent: np.ndarray, frequent_n: np.ndarray, common, total: float):
    """Scores of one partition's n-grams, summed for each text. ``repeats`` counts the n-grams after frequent contexts."""

    def score(grams: pa.Table, known: pa.Table) -> pa.Table:
        if not grams.num_rows:
            return pa.schema(SENT.items()).empty_table()
        table, table_n = common.value
        columns, count, at = _distinct(grams, order, table)
        gram = np.repeat(at.astype(np.int32), _all(grams, "times"))
        size = np.concatenate([[0], np.cumsum(grams.column("texts").to_numpy())])
        row = np.concatenate([_read(x, "<u2") + np.int32(b) for x, b in zip(grams.column("rows").to_pylist(), size, strict=False)])
        asked, asked_n = _all(known, "words", "<u8"), _all(known, "counts", "<i8")
        by = np.argsort(asked)
        asked, asked_n = asked[by], asked_n[by]

        def counts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            usual, at = _find(table, words)
            n = np.zeros(len(words), np.int64)
            n[usual] = table_n[at[usual]]
            n[~usual] = asked_n[np.searchsorted(asked, words[~usual])]
            return n, usual

        told = np.sum([repeats.ravel(), *known.column("repeats").to_pylist()], axis=0).reshape(order - 1, -1).astype(float)
        # The words' own probabilities.
        own, usual = counts(columns[0])
        p = (own + ADDED) / total
        value = np.log10(p)
        plain, new_known = np.where(usual, 0.0, value), ~usual & (own > 0)
        waits, shares = [], []
        for (use, context, key, n, one, which), factor in zip(_lengths(columns, count), map(discounts, told), strict=True):
            names, home = np.unique(context[one], return_inverse=True)
            many = np.bincount(home, n, len(names))
            spread, at = _find(frequent, names)
            many[spread] = frequent_n[at[spread]]
            far = np.flatnonzero(spread[home])
            # Partitions that share an n-gram each add their part of its mass.
            here = (n > 0).astype(float)
            everywhere = counts(key[far])[0]
            here[far] = n[far] / np.maximum(everywhere, 1)
            n[far] = everywhere
            # The mass of the context's seen n-grams, and what they have without its first word.
            share = factor[np.minimum(n, RELIABLE + 1)] * n / (many[home] + 1)  # one more occurrence is set aside for unseen words
            taken, theirs = np.bincount(home, share * here, len(names)), np.bincount(home, p[one] * here, len(names))
            with np.errstate(divide="ignore", invalid="ignore"):
                weight = np.where(spread, 0.0, np.log10((1 - taken) / (1 - theirs)))
                new = np.where(n > 0, np.log10(share), weight[home] + value[one])
            value[use], p[use] = new[which], share[which]  # only shares of seen n-grams are used again
            # Unseen n-grams of spread contexts wait for the backoff weight; the partition's share of it goes along.
            wait = np.full(len(context), -1, np.int64)
            wait[use] = np.where(spread[home] & (n == 0), at[home], -1)[which]
            late = np.flatnonzero(wait[gram] >= 0)
            waits.append(row[late] * np.int64(len(frequent)) + wait[gram[late]])
            shares.append(pa.table({"context": at[spread], "taken": taken[spread], "theirs": theirs[spread]}))
        late, late_n = np.unique(np.concatenate(waits), return_counts=True)
        late, late_context = np.divmod(late, max(1, len(frequent)))
        score, base, n_known = (np.bincount(row, x[gram], size[-1]) for x in (value, plain, new_known))
        there = np.flatnonzero(np.bincount(row, minlength=size[-1]))
        out = {c: [] for c in ("used", "score", "base_score", "n_known", "wait_row", "wait_context", "wait_n")}
        for lo, hi in zip(size[:-1], size[1:], strict=True):
            used = there[slice(*np.searchsorted(there, [lo, hi]))]
            w = slice(*np.searchsorted(late, [lo, hi]))
            packed = (
                _packed(np.diff(used - lo, prepend=0)), _packed(score[used], "<f8"), _packed(base[used], "<f8"), _packed(n_known[used]),
                _packed(late[w] - lo), _packed(late_context[w]), _packed(late_n[w]),
            )
            for column, x in zip(out.values(), packed, strict=True):
                column.append(x)
        texts = grams.select(["block", "docs", "base_score", "n_tokens", "n_known"]).rename_columns(["block", "docs", "own_base", "n_tokens", "own_known"])
        for c, x in out.items():
            texts = texts.append_column(c, pa.array(x, pa.binary()))
        return pa.concat_tables([texts, *shares, pa.schema(SENT.items()).empty_table()], promote_options="default").select(list(SENT))

    return score


def katz_scores(docs: DataFrame, learnt: str, order: int = 3) -> DataFrame:
    """``docs(doc_id, text, ...)`` -> log10 probability of each document, learning from rows where the SQL condition ``learnt`` holds.

    A word's probability depends on the ``order`` - 1 words before it (``order``
    is 2 or more), or on fewer and the start of the text.
    Returns doc_id, n_tokens (words and one end for each text), n_known (tokens
    seen in training), train_tokens, base_score (of single words) and score.
    Null and empty texts are just their end. Rows that share a doc_id, null
    included, are one document of several texts and returned once. doc_id is
    an integer. With nothing to learn from, all scores are those of unknown words.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.expr(learnt), F.lit(False)).alias("learnt"))
    size = docs.select(F.sum(F.octet_length("text")).alias("n")).head().n or 0
    parts = 1 + size * order // (12 * PARTITION)
    counts = write_and_read(gram_counts(texts, 1, np.zeros(0, np.uint64), parts), new_output_dir(spark, "word-counts"))
    sums = counts.agg(F.sum("tokens").alias("n"), F.sum("distinct").alias("v")).head()
    tokens, distinct = sums.n or 0, sums.v or 0
    total = tokens + ADDED * (distinct + 1)

    # Frequent contexts of each length, and the n-grams after them. Of a frequent context every part is frequent, too.
    none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    repeats, longer, contexts = np.zeros((order - 1, RELIABLE + 3), np.int64), counts, [none]
    for length in range(2, order + 1):
        found = _at_least(longer, max(1, FREQUENT * tokens / parts)) if parts > 1 else none
        if not len(found[0]):
            break
        contexts.append(found)
        longer = write_and_read(gram_counts(texts, length, found[0], parts), new_output_dir(spark, "gram-counts"))
        repeats[length - 2] = _added_up(longer, "repeats", RELIABLE + 3)
        counts = counts.unionByName(longer)
    frequent, frequent_n = (np.concatenate(x) for x in zip(*contexts, strict=True))
    by = np.argsort(frequent)
    frequent, frequent_n = frequent[by], frequent_n[by]
    # The largest counts, as many as tasks may know: those with so many bits or more.
    more = np.cumsum(_added_up(counts, "sizes", 64)[::-1])[::-1]
    common = spark.sparkContext.broadcast(_at_least(counts, 2.0 ** (int(np.argmax(more <= COMMON)) - 1)))

    grams = _sent_grams(texts, order, frequent, common, total, parts)
    answers = _answers(grams, counts, order, frequent, common, parts)
    scored = _scored(order, repeats, frequent, frequent_n, common, total)
    sent = grams.groupBy("target").cogroup(answers.groupBy("target")).applyInArrow(scored, SENT_SCHEMA)
    sums = stored(sent.groupBy("block", "context").applyInArrow(_added, SUM_SCHEMA))
    weights = {r.context: float(np.log10((1 - r.taken) / (1 - r.theirs))) for r in sums.where("taken IS NOT NULL").groupBy("context").agg(F.sum("taken").alias("taken"), F.sum("theirs").alias("theirs")).collect()}
    own = F.col("context").isNull()
    if weights:
        table = spark.createDataFrame(list(weights.items()), "context long, weight double")
        sums = sums.where(own | (F.col("n_tokens") > 0)).join(F.broadcast(table), "context", "left")
        sums = sums.withColumn("score", F.when(own, F.col("score")).otherwise(F.col("weight") * F.col("n_tokens")))
    scores = sums.groupBy("doc_id").agg(
        F.sum(F.when(own, F.col("n_tokens"))).alias("n_tokens"), F.sum("n_known").alias("n_known"), F.sum("base_score").alias("base_score"), F.sum("score").alias("score")
    )
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
