"""Exact copies, personal data, mixing and sharding against plain Python on small rows.

The personal data, credentials and texts below are made up for these tests.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from salesmart.llm import components, sharding
from salesmart.llm.exact_dedup import exact_duplicates
from salesmart.llm.mixing import mix_sources, source_rates
from salesmart.llm.pii import personal_data
from salesmart.llm.queries import shards
from salesmart.llm.sharding import Tree, shard_documents

SCHEMA = "doc_id long, text string, source string, n_chars long, kept string, shard string, row string"


def table(spark, rows, parts=3):
    """Documents of (id, text, source), with columns whose names clash with results."""
    return spark.createDataFrame([(i, t, s, None, "x", "y", "z") for i, t, s in rows], SCHEMA).repartition(parts)


def test_exact_duplicates(spark):
    texts = ["a b", "ab", "a\tb\n", None, "", "  ", "ä b", "äb", "long " * 20_000, "AB"]
    rows = [(i, texts[i % len(texts)], "s") for i in range(60)] + [(5, "twice", "s"), (5, "twice", "s"), (None, "ab", "s")]
    got = exact_duplicates(table(spark, rows, 20)).collect()
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", t or "")].append((-len(t or ""), i is None, i))
    expected = Counter()
    for i, t, _ in rows:
        norm = re.sub("[\x20\x09-\x0d]", "", t or "")
        expected[i, min(groups[norm])[2], len(groups[norm]), hashlib.sha256(norm.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    kept = Counter(r.text_sha256 for r in got if r.kept)
    assert len(kept) == len(groups) and set(kept.values()) == {1}
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


@pytest.mark.parametrize("at_once", [components.EDGES_AT_ONCE, 0])
@pytest.mark.parametrize("kind", ["long", "binary"])
def test_components(spark, monkeypatch, kind, at_once):
    """A long chain in mixed order, a star around its largest node, a ring, and edges that say nothing new."""
    monkeypatch.setattr(components, "EDGES_AT_ONCE", at_once)
    chain = [(i * 37 % 101 + 100, (i + 1) * 37 % 101 + 100) for i in range(100)]
    edges = chain + [(999, i) for i in range(300, 340)] + [(500, 502), (502, 501), (501, 500), (500, 502), (700, 700)]
    least = dict.fromkeys(range(100, 201), 100) | dict.fromkeys([*range(300, 340), 999], 300) | dict.fromkeys(range(500, 503), 500)
    name = (lambda n: n) if kind == "long" else (lambda n: bytearray([n // 256 + 127, n % 256]))
    got = components.components(spark.createDataFrame([(name(a), name(b)) for a, b in edges], f"a {kind}, b {kind}").repartition(3)).collect()
    assert sorted((r.node, r.root) for r in got) == sorted((name(n), name(r)) for n, r in least.items())


def test_components_of_few_edges_take_few_queries(spark):
    """The driver keeps every query's plan, so a long chain must not take a round of them for each doubling."""
    edges = spark.range(3000).selectExpr("id as a", "id + 1 as b")
    tracker, group = spark.sparkContext.statusTracker(), "components-of-few-edges"
    spark.sparkContext.setJobGroup(group, "few edges")
    try:
        assert components.components(edges).filter("root = 0").count() == 3001
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(tracker.getJobIdsForGroup(group)) <= 12


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def spans(text):
    """Spans of the four plain kinds by the textbook patterns."""
    def n(m):
        return re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(n(m)) <= 19 and luhn(n(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(n(m)) <= 15),
    ]
    return {(m.start(), k, m.end()) for k, rx, ok in kinds for m in re.finditer(rx, text) if ok(m)}


def test_personal_data_equals_plain_patterns(spark):
    texts = [
        "write to joe.doe%x@mail.example.com, now", "a@b.c_d@e.fg@h.i", "é€😀 x@y.zz 10.0.0.1 and 1.2.3.4.5.6.7.8", "@a.b a@ a@b",
        "999.1.1.1 0001.2.3.4 1.2.3", "card 4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (555) 010-9999 +49 30 1234567890123456 +1",
        "4111111111111111" * 3, None, "", "a" * 5_000, "1" * 5_000, "x@y" + ".z" * 20_000, "+1" + " (" * 20_000, "a@b.c " * 500, "1 - 2--3 4",
    ]
    got = {r.doc_id: r.found for r in personal_data(table(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()}
    for i, t in enumerate(texts):
        assert {(s.start, s.kind, s.end) for s in got[i]} == spans(t or ""), (t or "")[:60]
        assert got[i] == sorted(got[i])


def test_checksums_and_context(spark):
    texts = ["GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32", "ssn 123-45-6789", "part 123-45-6789", "ip 10.0.0.1", "10.0.0.1"]
    got = {r.doc_id: r.found for r in personal_data(table(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()}
    assert [[s.kind for s in got[i]] for i in range(6)] == [["iban"], [], ["ssn"], [], ["ip"], ["ip"]]
    assert got[4][0].score > got[5][0].score


def test_account_numbers_end_before_the_next_word(spark):
    numbers = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "SE4550000000058398257466", "PL61 1090 1014 0000 0712 1981 2874", "GB82 WEST 1234 5698 7654 32"]
    texts = [f"{n}{after}" for n in numbers for after in ("", " BIC CAIXESBB", " BANK", " 12 EUR")]
    got = {r.doc_id: r.found for r in personal_data(table(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        assert [(s.start, s.end) for s in got[i] if s.kind == "iban"] == [(0, len(numbers[i // 4]))], text


def test_mix_reaches_target_shares(spark):
    rows = [(i, "w" * (1 + i % 7), "big" if i % 10 else None) for i in range(20_000)] + [(-1, None, "tiny"), (None, "x", "tiny")]
    docs = table(spark, rows)
    weights = {"big": 1.0, None: 1.0, "tiny": 0.01, "absent": 5.0}
    mixed = mix_sources(docs, weights)
    assert mixed.columns == docs.columns + ["copy", "mix_order"]
    out = mixed.select("doc_id", "text", "source", "copy", "mix_order").collect()
    total = sum(len(r.text or "") + 1 for r in out)
    for source in ("big", None):
        share = sum(len(r.text or "") + 1 for r in out if r.source == source) / total
        assert abs(share - 1 / 2.01) < 0.02
    copies = defaultdict(list)
    for r in out:
        copies[r.doc_id].append(r.copy)
    assert all(sorted(c) == list(range(1, len(c) + 1)) for c in copies.values())
    # The tiny source repeats hundreds of times: its mean exceeds what one table inverts.
    rate = {r.source: r.rate for r in source_rates(docs, weights).collect()}
    assert rate["tiny"] > 50 and abs(len(copies[-1]) - rate["tiny"]) < 6 * rate["tiny"] ** 0.5
    counts = Counter(len(copies[i]) for i in range(20_000) if i % 10)
    assert abs(counts[0] / 18_000 - 2.718281828 ** -rate["big"]) < 0.02
    orders = [r.mix_order for r in out]
    assert orders == sorted(orders) and len(set(orders)) > 0.99 * len(orders)


def test_mix_edges(spark):
    docs = table(spark, [(1, "a", "s"), (2, "b", "t")])
    with pytest.raises(ValueError):
        mix_sources(docs, {"none": 1.0})
    assert mix_sources(docs.limit(0)).count() == 0
    assert {r.source for r in mix_sources(docs, {"s": 1.0}, epochs=50).collect()} == {"s"}


def test_shards(spark):
    docs = table(spark, [(i, "t", "s") for i in range(17_000)] + [(None, "t", "s"), (3, "t", "s")])
    out = shard_documents(docs).collect()
    assert len(out) == 17_002
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) and 850 < len(s) < 1275 for s in slots.values())
    assert 750 < sum(r.grown_shard == 16 for r in out) < 1250
    again = {r.doc_id: r.shard for r in shard_documents(docs.select("doc_id"), Tree(added=1)).collect()}
    assert all(again[r.doc_id] == r.grown_shard for r in out)


def test_shards_hold_whole_documents(spark, odd, monkeypatch):
    placed = []
    monkeypatch.setattr(sharding, "shard_documents", lambda docs: placed.append(shard_documents(docs)) or placed[0])
    out = shards(spark, odd).collect()
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert set(docs.columns) <= set(placed[0].columns)
    texts = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in out) == texts


def test_empty_tables(spark):
    docs = table(spark, [(1, "a", "s")]).limit(0)
    for f in (exact_duplicates, personal_data, shard_documents):
        assert f(docs).count() == 0
