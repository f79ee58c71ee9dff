"""The training-data operators against brute-force versions, on small rows built here. All texts are made up for the tests."""

import datetime
import gzip
import hashlib
import io
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablecheck.llm import katz, ngram_join, packing, pseudonyms, quality, toxicity, url_rules, vector_links, warc, words
from tablecheck.llm.bpe import StretchEncoder
from tablecheck.llm.decontamination import benchmark_leaks, without_leaks

WORDS = [a + b for a in "ba ke li mo nu ra si to".split() for b in "da fe gi po ru".split()]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def roots(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120).split()
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one two"), (4, "ONE two"), (5, "one"), (6, prose(2, 4000)), (7, prose(2, 4000))]
    for k in range(40):  # a family of near copies, some of them too far from others
        copy = list(base)
        for j in range(k % 5):
            copy[(k * 7 + j * 23) % 120] = f"x{k}y{j}"
        rows.append((10 + k, " ".join(copy)))
    return rows + [(100 + k, prose(50 + k, 60) + " " + " ".join(base[:25])) for k in range(30)]


def test_near_duplicates_match_all_pairs(spark, texts):
    df = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, n_shingles int")
    got = {r.doc_id: r for r in ngram_join.near_duplicates(df).collect()}
    sets = {}
    for i, t in texts:
        w = words_of(t)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert {i: r.component_id for i, r in got.items()} == roots(sets, links)
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_variants_of_a_text_meet_about_once(spark):
    rng = random.Random(5)
    sets = []
    for k in range(60):
        lost = set(rng.sample(range(200), rng.choice([10, 10, 40])))
        sets.append(sorted(x + 0.5 * (x in lost) + k * 1e-3 * (x in lost) for x in range(200)))
    names = {x: i for i, x in enumerate(sorted({x for s in sets for x in s}))}
    sets = [[names[x] for x in s] for s in sets]
    prefixes = [s[:41] for s in sets]
    several = {x for x, n in Counter(x for s in prefixes for x in s).items() if n > 1}
    rows = [(k, 200, p[-1], 41, k, [x for x in p if x in several]) for k, p in enumerate(prefixes)]
    groups = spark.createDataFrame(rows, "g long, n long, last long, p int, c long, items array<long>")
    pairs = list(combinations(range(60), 2))
    similar = {(a, b) for a, b in pairs if 100 * len({*sets[a]} & {*sets[b]}) >= 80 * len({*sets[a]} | {*sets[b]})}
    assert 100 < len(similar) < len(pairs)
    assert ngram_join._first_meetings(groups, 80).count() < 1.5 * len(pairs)
    assert similar <= {(r.g1, r.g2) for r in ngram_join._near_groups(groups, 80).collect()}


def test_near_duplicates_of_an_empty_table(spark):
    assert ngram_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_linked_vectors_match_all_pairs(spark):
    r = np.random.default_rng(0)
    centres = r.standard_normal((12, 16))
    rows = [(k, (centres[k % 12] + 0.03 * r.standard_normal(16)).tolist(), k % 2) for k in range(200)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], None), (302, None, 0), (303, [0.0] * 16, 0), (304, [float("nan")] * 16, 0), (305, [1.0], 0), (306, [], 0)]
    got = {x.vec_id: (x.n_links, x.component_id) for x in vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [(i, np.array(v) / np.linalg.norm(v), y) for i, v, y in rows if y is not None and i < 301]
    links = [(a, b) for a, x, y in good for b, z, w in good if a < b and y == w and x @ z >= 0.98]
    root = roots([i for i, _, _ in rows], links)
    assert got == {i: (sum(i in p for p in links), root[i]) for i, _, _ in rows}


@pytest.mark.parametrize("cell", [256, 8])
def test_vectors_of_every_length_are_linked(spark, monkeypatch, cell):
    monkeypatch.setattr(vector_links, "CELL", cell)
    r = np.random.default_rng(2)
    rows = []
    for size, n in ((16, 90), (24, 60), (3, 2)):
        centres = r.standard_normal((n // 2, size))
        rows += [(len(rows) + k, (centres[k % (n // 2)] + 0.01 * r.standard_normal(size)).tolist(), 0) for k in range(n)]
    got = {x.vec_id: (x.n_links, x.component_id) for x in vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = [np.array(v) / np.linalg.norm(v) for _, v, _ in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a + 1, len(rows)) if len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.98]
    root = roots(range(len(rows)), links)
    assert got == {i: (sum(i in p for p in links), root[i]) for i in range(len(rows))}


def test_cutting_patterns_cover_demand():
    r = np.random.default_rng(1)
    demand = r.integers(0, 200, 64)
    plan = packing.cutting_patterns(demand)
    sizes = np.arange(1, 65)
    assert (sum(n * p for n, p in plan) == demand).all() and all((p * sizes).sum() <= 64 for _, p in plan)
    # Small pieces leave almost no room: the volume is a bound that a good plan reaches.
    demand[24:] = 0
    assert sum(n for n, _ in packing.cutting_patterns(demand)) <= 1.01 * (demand * sizes).sum() / 64 + 2
    assert packing.cutting_patterns(np.zeros(8, np.int64)) == []


def test_cutting_patterns_reach_the_dual_bound(monkeypatch):
    """With pieces of all sizes, the last prices of the linear program bound every plan from below."""
    best, seen = packing._best_pattern, []

    def noted(value, room):
        seen.append((value.copy(), best(value, room)))
        return seen[-1][1]

    monkeypatch.setattr(packing, "_best_pattern", noted)
    demand = np.random.default_rng(1).integers(0, 200, 64)
    used = sum(n for n, _ in packing.cutting_patterns(demand))
    value, (gain, _) = seen[-1]
    least = (np.maximum(value, 0) * demand).sum() / max(1, gain)
    assert least - 1e-6 <= used <= 1.01 * least + 2


def test_packing_places_every_id_once(spark, texts):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [(900, "a  b\n\nc  d\u00a0 e it's \u3000x"), (901, "\n x"), (901, "\n x")]
    rows = packing.pack_documents(spark.createDataFrame(texts + odd, "doc_id long, text string"), path, length=256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, t in texts + odd[:1]:
        ids, at = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    assert len(by_doc[901]) == 2
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256


def test_url_rules_match_plain_comparison(spark):
    rules = [url_rules.UrlRule(True, "org"), url_rules.UrlRule(False, "a.org", "/es/"), url_rules.UrlRule(False, "a.org", "/es/1"), url_rules.UrlRule(True, "com", "/fr/")]
    urls = [None, "", "a.org/es/", "http://A.org/es/1?x", "https://www.a.org/es/2#t", "x://ba.org/es/1", "http://a.org", "http://b.com/fr/", "http://b.com/x.a.org/es/", "http://c.net/é", "h://a://b.org/", "http://a.org?/es/", "http://a.org/" + "q" * 5000]
    got = {r.url: r for r in url_rules.judge_urls(spark.createDataFrame([(u, 1) for u in urls], "url string, host int"), rules).collect()}
    for u in urls:
        place = re.split("[?#]", u.split("://", 1)[1])[0] if u and "://" in u else ""
        host, path = place.split("/", 1)[0].lower(), "/" + place.split("/", 1)[1] if "/" in place else ""
        fit = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fit, key=lambda r: len(r.text), default=None)
        assert (got[u].host, got[u].path, got[u].rule) == (host, path, best and best.text)
        assert got[u].verdict == ("allow" if best is None or best.allow else "block")


def test_url_rules_with_wildcards(spark):
    rule = url_rules.UrlRule
    rules = [rule(False, "*.a.org", "/*/ads"), rule(False, "b.org", "/c++"), rule(False, "b.org", r"/x\*y"), rule(True, "b.org", "/c"), rule(False, "sh*p.com")]
    want = {
        "http://x.a.org/1/ads/2": r"*.a.org/*/ads", "http://a.org/1/ads": None, "http://x.a.org/ads": None, "http://b.org/c++/1": "b.org/c++",
        "http://b.org/ccc": "b.org/c", "http://b.org/x*yz": r"b.org/x\*y", "http://b.org/x1yz": None, "http://www.shop.com/": "sh*p.com/",
        "http://sh.org/p.com/": None, "http://ship.com.org/": None,
    }
    got = url_rules.judge_urls(spark.createDataFrame([(u,) for u in want], "url string"), rules).collect()
    assert {r.url: r.rule for r in got} == want


def test_short_texts_fill_sequences(spark):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(spark.range(20_000).selectExpr("id AS doc_id", "'a' AS text"), path).collect()
    assert len(rows) == 20_000 and sum(r.length for r in rows) >= 0.95 * 2048 * len({r.sequence_id for r in rows})
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)


def test_encoding_a_block_needs_little_memory():
    import os
    import tracemalloc

    encoder = StretchEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    data, offsets = words.text_bytes(pa.array([prose(k, 2000) for k in range(200)]))
    encoder.encode(data, offsets)
    tracemalloc.start()
    ids, rows = encoder.encode(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(rows) == 201 and rows[-1] == len(ids) and peak < 10 * len(data)


def test_archives_round_trip_in_small_ranges(spark):
    noise = "".join(random.Random(3).choice("abcdefghij0123456789é") for _ in range(30_000))
    pages = [(1, "http://a", "x" * 2000), (2, None, "x" * 2000), (3, "http://c\nd", None), (4, "u", "short"), (5, "u", "short"), (6, "u", noise), (7, "u", "\r\n\r\nWARC/1.1\r\n")]
    folder = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    for span in (700, 1 << 20):
        got = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_archives(spark, folder, span).collect()}
        assert len(got) == len(pages)
        for i, _, html in pages:
            body = (html or "").encode()
            assert got[i].digest == hashlib.sha1(body).hexdigest() and got[i].payload_bytes == len(body)
            assert got[i].payload is None if i == 1 else bytes(got[i].payload) == body
        assert got[1].record_type == "revisit" and got[1].refers_to == "urn:page:2"


def test_range_reader_skips_false_magic():
    member = warc.encode_record("urn:page:1", "u", b"hello", "0", 5, None)
    data = b"\x1f\x8b\x08junk" + gzip.compress(b"no archive") + member
    for start in range(len(data) - len(member) + 1):
        assert [r.start for r in warc.records_in_range(io.BytesIO(data), start, len(data))] == [len(data) - len(member)]
    assert not list(warc.records_in_range(io.BytesIO(data), len(data) - len(member) + 1, len(data)))


def test_ranges_are_read_in_many_tasks(spark):
    pages = [(i, "u", prose(i, 300)) for i in range(60)]
    folder = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    read = warc.read_archives(spark, folder, 4096)
    assert read.count() == 60 and read.select(F.spark_partition_id()).distinct().count() > 5


def test_pseudonyms_keep_format_and_link():
    key = b"k" * 64
    for size in (2, 10, 1000):
        assert {pseudonyms.permute(x, size, key, "t") for x in range(size)} == set(range(size))
    # Numbers and addresses made up for the test.
    text = "card 4539 1488 0343 6467, born 1990-02-28, a.b@mail.example.com, 10.1.2.3, +1 (555) 555-0100"
    new, kinds = pseudonyms.pseudonymise(text, key)
    assert sorted(kinds) == ["card", "date", "email", "ip", "phone"]
    digits = re.sub(r"\D", "", re.search(r"card ([\d ]+)", new)[1])
    assert pseudonyms.luhn_digit(digits[:-1]) == digits[-1] and datetime.date.fromisoformat(re.search(r"born (\S+),", new)[1])
    assert pseudonyms.pseudonymise("x " + text, key)[0] == "x " + new
    for clean in ("", "version 4.0.1 of 2024, 4539 1488 0343 6468", "a" * 100_000, "1 " * 50_000):
        assert pseudonyms.pseudonymise(clean, key)[0] == clean


def test_phone_numbers_without_separators():
    """The numbers are made up for the test."""
    key = b"k" * 32
    for plain, spaced in (("+15555550100", "+1 555 555 0100"), ("+493012345678", "+49 30 1234 5678"), ("+35312345678", "+353 1 234 5678")):
        (one, kinds), (two, _) = (pseudonyms.pseudonymise(f"call {x} now", key) for x in (plain, spaced))
        assert kinds == ["phone"] and plain not in one
        assert re.sub("[^0-9+]", "", one) == re.sub("[^0-9+]", "", two)
        assert one[5:].startswith(spaced.split()[0])


def test_pseudonyms_beside_other_numbers():
    key = b"k" * 64
    # Numbers made up for the test.
    card, iban = "4539148803436467", "ES9121000418450200051332"
    new_card, new_iban = (pseudonyms.pseudonymise(x, key)[0] for x in (card, iban))
    four = lambda x: " ".join(x[k : k + 4] for k in range(0, len(x), 4))
    assert new_card != card and new_iban != iban
    for text in ("{} 124", "124 {}", "{} 2031", "7 {} 12/31", "{0} {0}"):
        assert pseudonyms.pseudonymise(text.format(card), key)[0] == text.format(new_card)
        assert pseudonyms.pseudonymise(text.format(four(card)), key)[0] == text.format(four(new_card))
    for text in ("{}", "{} 2031", "{} EUR", "{0} {0}"):
        assert pseudonyms.pseudonymise(text.format(four(iban)), key)[0] == text.format(four(new_iban))
    for text in ("2024-01-05 " + card, card + " 2024-01-05"):
        assert sorted(pseudonyms.pseudonymise(text, key)[1]) == ["card", "date"] and new_card in pseudonyms.pseudonymise(text, key)[0]
    assert sorted(pseudonyms.pseudonymise("+1 555 555 0100 2024-01-05", key)[1]) == ["date", "phone"]


def test_dates_in_both_orders_have_pseudonyms_of_their_own():
    days = [datetime.date(1990, 1, 1) + datetime.timedelta(k) for k in range(2000)]
    texts = {f"{d:%m/%d/%Y}" for d in days} | {f"{d:%d/%m/%Y}" for d in days if d.day > 12}
    new = {pseudonyms.pseudonymise(x, b"k" * 64)[0] for x in texts}
    assert len(new) == len(texts) and len(new & texts) < 0.1 * len(texts)
    assert pseudonyms.pseudonymise("25/13/1990 and 31/02/1990", b"k" * 64)[1] == []


def test_pseudonyms_keep_other_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (None, "10.1.2.3", None)]
    got = pseudonyms.pseudonymise_documents(spark.createDataFrame(rows, "doc_id long, text string, pii_kinds int"), "k").collect()
    assert [(r.doc_id, r.pii_kinds) for r in got] == [(1, []), (2, []), (None, ["ip"])] and got[0].text is None


def test_leaks_are_found_and_clean_texts_kept(spark):
    item, other = prose(7, 40), prose(8, 25)
    edited = item.split()
    edited[20] = "changed"
    docs = [(1, prose(9, 300) + " " + item + " " + prose(10, 50)), (2, prose(11, 400)), (3, None), (4, ""), (5, other.upper()), (6, prose(12, 30) + " " + " ".join(item.split()[:15])), (7, item)]
    bench = spark.createDataFrame([(1, item), (2, other), (3, "too short"), (4, None)], "item_id long, text string")
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in benchmark_leaks(df, bench).collect()) == [(1, 1, 1.0), (5, 2, 1.0), (7, 1, 1.0)]
    assert sorted(r.doc_id for r in without_leaks(df, bench).collect()) == [2, 3, 4, 6]


def test_swapping_groups_does_not_change_scores():
    assert toxicity.swapped("Women and men", (("women", "men"),)) == "men and women" and toxicity.swapped("none", (("women", "men"),)) is None
    r = random.Random(4)
    rows = []
    for k in range(400):  # "vile" is the toxic word; "muslims" is mentioned more often in toxic texts
        toxic = k % 4 == 0
        rows.append((f"{prose(k, 20)} {'vile' if toxic else 'kind'} {'muslims' if r.random() < (0.9 if toxic else 0.1) else ''}", int(toxic)))
    buckets = lambda ts: list(toxicity.text_buckets(pa.array(ts, pa.string())))
    own, labels = buckets([t for t, _ in rows]), np.array([y for _, y in rows])
    pairs = [(k, toxicity.swapped(t, toxicity.GROUPS)) for k, (t, _) in enumerate(rows)]
    twins = list(zip([k for k, t in pairs if t], buckets([t for _, t in pairs if t]), strict=True))
    test = pa.array(["we met muslims there", "we met christians there", "vile people", None], pa.string())
    fair, plain = toxicity.fit_toxicity(own, labels, twins, penalty=5.0).scores(test), toxicity.fit_toxicity(own, labels, []).scores(test)
    assert abs(fair[0] - fair[1]) < 0.5 * abs(plain[0] - plain[1]) and fair[2] > 0.5 > fair[0] and 0 <= fair[3] <= 1


def test_quality_votes():
    good, bad = [prose(k, 80) for k in range(60)], [" ".join(f"{w.upper()}!!" for w in prose(k, 80).split()) for k in range(60, 120)]
    model = quality.fit_quality(pa.array(good[:40] + bad[:40]), np.array([1] * 40 + [0] * 40))
    scores = model.scores(pa.array([*good[40:], *bad[40:], None, ""], pa.string()))
    assert (scores[:20] > 0.7).all() and (scores[20:40] < 0.3).all() and ((0 <= scores) & (scores <= 1)).all()


@pytest.mark.parametrize("partition", [3_000_000, 60])
def test_backoff_probabilities_sum_to_one(spark, monkeypatch, partition):
    """Each possible next word is scored as a text of its own; with one unknown word their probabilities add up to one."""
    monkeypatch.setattr(katz, "PARTITION", partition)
    train = [(k, prose(k, 30)) for k in range(20)]
    known = sorted({w for _, t in train for w in t.split()})
    test = [(1000 + k, w) for k, w in enumerate([*known, "unheard", ""])]
    got = {r.doc_id: r for r in katz.katz_scores(spark.createDataFrame(train + test, "doc_id long, text string"), "doc_id < 1000").collect()}
    n, v = sum(len(t.split()) + 1 for _, t in train), len(known) + 1
    assert got[1000].train_tokens == n and got[1000].n_tokens == 2 and got[1000 + len(known)].n_known == 1
    assert got[1000 + len(known)].base_score == pytest.approx(np.log10(0.1 / (n + 0.1 * (v + 1))) + np.log10(20.1 / (n + 0.1 * (v + 1))))
    # P(w | start) = P(text w) / P(end | w); for the unknown word, whose context is new, P(end) is the plain one.
    plain_end = np.log10(20.1 / (n + 0.1 * (v + 1)))
    assert 10 ** (got[1000 + len(known)].score - plain_end) + 10 ** got[1000 + len(known) + 1].score < 1
    assert all(r.score < 0 for r in got.values())


def test_texts_are_returned_in_parts_of_bounded_size():
    batch = pa.RecordBatch.from_arrays([pa.array(range(50)), pa.array([None, "", *("ab " * 50_000 for _ in range(48))])], ["doc_id", "text"])
    parts = list(words.row_parts(batch, 1))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch])) and max(p.nbytes for p in parts) < 2 << 20


def test_backoff_exchanges_n_grams_once(spark, monkeypatch):
    """Discounts and scores come from the same exchange of n-grams, the largest step of the job."""
    plans = []

    def read(df):
        rows = df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return spark.createDataFrame(rows, df.schema)

    monkeypatch.setattr(katz, "stored", read)
    monkeypatch.setattr(katz, "PARTITION", 60)
    docs = spark.createDataFrame([(k, prose(k, 30)) for k in range(40)], "doc_id long, text string")
    assert katz.katz_scores(docs, "doc_id < 30").count() == 40
    assert "ReusedExchange" in plans[0].split("Initial Plan")[0]


@pytest.mark.parametrize("x", [[], [0], [3, 2**32 - 1, 0, 70_000]])
def test_backoff_packs_numbers(x):
    assert katz._read(katz._packed(np.array(x, np.int64))).tolist() == x


def katz_by_hand(train, texts, order):
    """Scores by the recursive definition, with counts in dictionaries."""
    grams = [Counter() for _ in range(order + 1)]

    def steps(text):
        w = ["", *words_of(text), ""]
        return [(w[i], [tuple(w[max(0, i - k) : i]) for k in range(1, min(order - 1, i) + 1)]) for i in range(1, len(w))]

    for text in train:
        for w, contexts in steps(text):
            grams[1][w] += 1
            for c in contexts:
                grams[len(c) + 1][c, w] += 1
    n, v = sum(grams[1].values()), len(grams[1])
    factors = {k: katz.discounts(np.bincount([min(c, 7) for c in grams[k].values()], minlength=8).astype(float)) for k in range(2, order + 1)}
    after = {}
    for k in range(2, order + 1):
        for (c, w), m in grams[k].items():
            after.setdefault(c, {})[w] = m

    def p(w, context):
        if not context:
            return (grams[1][w] + 0.1) / (n + 0.1 * (v + 1))
        seen, factor = after.get(context, {}), factors[len(context) + 1]
        share = {x: factor[min(m, 6)] * m / (sum(seen.values()) + 1) for x, m in (seen.items() if w not in seen else [(w, seen[w])])}
        return share[w] if w in seen else (1 - sum(share.values())) / (1 - sum(p(x, context[1:]) for x in seen)) * p(w, context[1:])

    return [sum(np.log10(p(w, contexts[-1])) for w, contexts in steps(t)) for t in texts]


@pytest.mark.parametrize("order", [2, 3, 4])
@pytest.mark.parametrize("partition, frequent", [(3_000_000, 1 / 500), (60, 1 / 500), (60, 1 / 40)])
def test_backoff_matches_the_recursive_definition(spark, monkeypatch, order, partition, frequent):
    monkeypatch.setattr(katz, "PARTITION", partition)
    monkeypatch.setattr(katz, "FREQUENT", frequent)
    r = random.Random(5)
    some = lambda n: " ".join(WORDS[min(int(r.expovariate(0.4)), 39)] for _ in range(n))
    train, test = [some(r.randrange(30)) for _ in range(60)], [*(some(12) for _ in range(20)), "", "unheard", "unheard " + WORDS[0]]
    rows = [*enumerate(train), *enumerate(test, 1000)]
    got = {x.doc_id: x.score for x in katz.katz_scores(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id < 1000", order).collect()}
    assert [got[i] for i, _ in rows] == pytest.approx(katz_by_hand(train, train + test, order))
