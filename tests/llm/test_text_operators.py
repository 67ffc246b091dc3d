"""Token files, token counts, secrets, leaks, near copies and quality on small rows.

Texts and credentials below are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.llm import decontamination, near_dedup, quality, queries
from salesmart.llm.components import components
from salesmart.llm.encoding import Encoder
from salesmart.llm.secrets import find_secrets, novelty, scan_secrets
from salesmart.llm.token_counts import PieceCounter, count_tokens
from salesmart.llm.token_files import read_tokens, write_tokens

VOCABULARY = [a + b for a in "bcdfglmnprst" for b in "aeiou"]


def prose(seed, words):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(VOCABULARY, k=3)) for _ in range(words))


def table(spark, texts, first=0, parts=3):
    rows = [(first + i, t, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, row long").repartition(parts)


def test_token_files_round_trip(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [prose(i, 40) for i in range(200)] + [None, "", "a  b\n\n c ", "end<|endoftext|> x", "é 日本 " * 3000, " lead", "same", "same"]
    write_tokens(table(spark, texts), f"{scratch_dir}/t", Path(path).read_text())
    tokenizer, start = Tokenizer.from_file(path), 0
    got = {r.id: r for r in read_tokens(spark, f"{scratch_dir}/t").collect()}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32, bytes(got[i].tokens)) == (start, len(ids) // 4, zlib.crc32(ids), ids)
        start += len(ids) // 4
    assert [r.start for r in read_tokens(spark, f"{scratch_dir}/t", [7]).collect()] == [got[7].start]
    write_tokens(table(spark, texts).limit(0), f"{scratch_dir}/none", Path(path).read_text())
    assert read_tokens(spark, f"{scratch_dir}/none").count() == 0


def test_stored_words_are_bounded_by_their_size(monkeypatch):
    monkeypatch.setattr("salesmart.llm.encoding.KEPT_BYTES", 100_000)
    monkeypatch.setattr("salesmart.llm.encoding.TEXTS_AT_ONCE", 1)
    encoder = Encoder(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text())
    texts = [f"{i}" + "日本語" * 5_000 for i in range(20)]  # no spaces: each text is one word
    for text, ids in zip(texts, encoder.encode(pa.array(texts))):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) <= 3


def test_pieces_keep_token_ids():
    encoder, rnd = Encoder(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()), random.Random(2)
    parts = [*"aabé '.,!?\n\t5²½µªºő日_-\x1c\xa0", "'s", "'re", "  ", " the", "\r\n", "\u0301"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 14))) for _ in range(20_000)]
    for text, ids in zip(texts, encoder.encode(pa.array(texts))):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def greedy(word, entries):
    n = at = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in entries), None)
        n += 1 if end else len(word[at].encode())
        at = end or at + 1
    return n


def test_piece_counts_equal_greedy_matching():
    rnd = random.Random(1)
    for _ in range(300):
        entries = {"".join(rnd.choices("abé▁", k=rnd.randint(1, 5))) for _ in range(rnd.randint(1, 15))}
        counter = PieceCounter(entries)
        for _ in range(20):
            word = "".join(rnd.choices("abé▁z", k=rnd.randint(0, 12)))
            assert counter.count(word) == greedy(word, entries), (entries, word)


def test_token_counts(spark):
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(table(spark, ["ab abab", None, "", "z " * 5000]), ["▁ab", "ab", "a"]).collect()}
    assert got == {0: (2, 3), 1: (0, 0), 2: (0, 0), 3: (5000, 5000 * 4)}


def test_secrets(spark):
    key = "f3a9c1d07b264e58a1c2"
    texts = [
        f'token = "{key}"', "PASSWORD:short", f"AKIA{'Q7' * 8} x", "ab12" * 8, None, "", f"Bearer {key}X/9zQ", "bearer authorization_password_string",
        "Key apiKey=abcdefghij", "secret=a secret=abcdefgh", "word " * 50_000,
    ]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in scan_secrets(table(spark, texts)).collect()}
    assert got[0] == [("assign", 0, len(texts[0]) - 1)] and got[2] == [("access", 0, 20)] and got[3] == [("hex", 0, 32)]
    assert got[6] == [("novel", 7, len(texts[6]))] and got[9] == [("assign", 9, 24)]
    assert [got[i] for i in (1, 4, 5, 7, 8, 10)] == [[]] * 6
    assert novelty(key, "") > 0.6 > novelty("configuration.environment", "") and novelty(key, f"old {key}") < 0.5
    assert find_secrets("") == []


def test_every_long_string_near_a_sensitive_word_is_measured():
    key = "wJq7XtnF3MIK9MDbGxRfiCYz2EpLm0KeySa8TuVh"  # made up for this test
    before = ["AWS_SECRET_ACCESS_KEY=", "SECRET_KEY = '", "'api_key' => '", "the api key is ", "token configuration.environment ", "bearer application.configuration "]
    for text in before:
        assert [s[:3] for s in find_secrets(f"{text}{key}' x")] == [(len(text), len(text) + len(key), "novel")], text
    for text in ("the secret of configuration.environment", "token authentication_credentials connection_database", "signature=" * 20_000):
        assert find_secrets(text) == []


def test_leaks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", 500)
    items = [prose(900, 30), prose(901, 10), "Short One", None, "...", "the " * 12, prose(900, 30)]
    w = items[0].split()
    texts = [prose(i, 60) for i in range(40)] + [
        f"{prose(50, 9)} {' '.join(w[3:18])} {prose(51, 5)}", " ".join(w[:9]), "x SHORT,one short two", None, "", "the " * 300,
        f"{' '.join(w[:5])} added {' '.join(w[5:10])}", items[1] + " " + items[1], "short", "one",
    ]
    benchmark = spark.createDataFrame([(10 * i, t) for i, t in enumerate(items)], "item_id long, text string")

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())

    def expected(text):
        own, hit, of = words(text), set(), set()
        for i, item in enumerate(items):
            v = words(item)
            for window in {tuple(v[j : j + 10]) for j in range(max(1, len(v) - 9))} - {()}:
                for at in range(len(own) - len(window) + 1):
                    if tuple(own[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        of.add(str(10 * i))
        return len(own), len(hit), sorted(of)

    for block in (8 << 20, 100):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        got = {r.doc_id: r for r in decontamination.contamination(table(spark, texts), benchmark).collect()}
        assert len(got) == len(texts)
        for i, t in enumerate(texts):
            assert (got[i].n_words, got[i].n_hit, got[i].items) == expected(t), t
    assert got[46].near_items == ["0", "60"]
    assert decontamination.contamination(table(spark, texts).limit(0), benchmark).count() == 0


def test_near_copies(spark):
    base = [prose(i, 200) for i in range(30)]
    texts, group = [], []
    for g, text in enumerate(base):
        for copy in range(1 + 3 * (g % 3)):
            w = text.split()
            w[(17 * copy) % 200] = f"new{copy}"
            texts.append(" ".join(w))
            group.append(g)
    big = prose(77, 300).split()
    for i in range(150):  # one large group
        w = list(big)
        w[i] = "other"
        texts.append(" ".join(w))
        group.append("big")
    passage = prose(78, 60)
    for i in range(60):  # a shared passage alone makes no near copy
        texts.append(passage + " " + prose(500 + i, 100))
        group.append(f"passage {i}")
    texts += [None, "", "two words", "Two, WORDS!", "other words"]
    group += ["null", "empty", "short", "short", "other"]
    got = {r.doc_id: r for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    members = defaultdict(list)
    for i, g in enumerate(group):
        members[g].append(i)
    for g, ids in members.items():
        assert {got[i].group_id for i in ids} == {ids[0]} and {got[i].group_size for i in ids} == {len(ids)}, g
        assert [i for i in ids if got[i].kept] == ids[:1]
    assert near_dedup.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_samples_agree_as_often_as_texts_are_alike():
    rnd = np.random.default_rng(4)
    every = np.unique(rnd.integers(0, 1 << 32, 1050, dtype=np.uint32))
    weight = rnd.uniform(0.5, 7, len(every)).astype(np.float32)
    mixed = rnd.permutation(len(every))
    a, b = np.sort(mixed[:900]), np.sort(np.concatenate([mixed[:700], mixed[900:]]))
    same = near_dedup.similarity(every[a], weight[a], every[b], weight[b])
    agreed = []
    for other in range(20):  # other hashes of the same shingles
        shingles = np.concatenate([every[a], every[b]]) ^ np.uint32(other)
        bands, weights = near_dedup.Sampler().bands(shingles, np.concatenate([weight[a], weight[b]]), np.array([0, len(a), len(a) + len(b)]))
        agreed.append((bands[0] == bands[1]).mean())
        assert np.allclose(weights, [weight[a].sum(), weight[b].sum()], rtol=1e-4)
    assert abs(np.mean(agreed) - same**near_dedup.ROWS) < 0.12


def shingles_of(row):
    packed = (pa.array([x], pa.binary()) for x in (row.shingles, row.weights))
    return near_dedup._unpacked(next(packed), "<u4", True)[0], near_dedup._unpacked(next(packed), "<f4")[0]


def test_shingles_weigh_by_their_own_documents(spark, monkeypatch):
    """Weights follow exact document counts, however many other shingles there are."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 20_000)
    common = prose(1, 5)
    texts = [f"{common} {prose(100 + i, 600)}" for i in range(600)] + [f"{common} {common}", None, ""]
    runs = [Counter(tuple(w[j : j + 5]) for j in range(len(w) - 4)) for w in ((t or "").split() for t in texts)]
    having = Counter(run for own in runs for run in own)
    docs = table(spark, texts).select(F.col("doc_id").alias("id"), "row", "text")
    got = {r.id: r for r in near_dedup._shingles(docs).collect()}
    assert len(got) == len(texts)
    for i, own in enumerate(runs):
        shingles, weights = shingles_of(got[i])
        expected = [(2 - np.log(having[run] + 1) / np.log(len(texts) + 2)) * (1 + np.log(n)) for run, n in own.items()]
        assert got[i].row == i and (np.diff(shingles.astype(np.int64)) > 0).all()
        assert len(weights) == len(shingles) == len(own) and np.allclose(np.sort(weights), np.sort(expected), atol=1e-5)


def test_no_link_of_a_large_group_is_lost(spark):
    """Copies with more and more words of their own: groups are those of all pairs compared."""
    rnd, base = random.Random(8), prose(600, 150).split()
    texts = []
    for i in range(120):
        w = list(base)
        for at in rnd.sample(range(150), i % 8):
            w[at] = f"own{i}x{at}"
        texts.append(" ".join(w))
    docs = table(spark, texts)
    got = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(docs).collect()}
    sets = [{tuple(t.split()[j : j + 5]) for j in range(146)} for t in texts]
    alike = [[len(a & b) / len(a | b) for b in sets] for a in sets]
    for i, row in enumerate(alike):
        assert all(got[i] == got[j] for j, s in enumerate(row) if s >= 0.87), i
        if max(s for j, s in enumerate(row) if j != i and sets[i] != sets[j]) < 0.75:
            assert [j for j in got if got[j] == got[i]] == [i]


@pytest.mark.parametrize("at_once", [500_000, 10])
def test_components(spark, monkeypatch, at_once):
    monkeypatch.setattr("salesmart.llm.components.EDGES_AT_ONCE", at_once)
    rnd = random.Random(5)
    pairs = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(rnd.randint(200, 400), rnd.randint(200, 400)) for _ in range(90)]
    root = {v: v for p in pairs for v in p if p[0] != p[1]}
    for _ in range(400):
        for a, b in pairs:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    got = components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == root and len(got) == len(root)


def test_quality(spark):
    good = [prose(i, 60) for i in range(300)]
    bad = [" $$ ".join(prose(1000 + i, 40).split()) for i in range(150)]
    docs = table(spark, good + bad + [None, ""])
    model = quality.fit_quality(docs.filter("doc_id % 3 != 0 and doc_id < 450"), F.col("doc_id") < 300)
    got = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((got[i] > 0.5) == (i < 300) for i in range(0, 450, 3))
    assert got[450] == got[451] and 0 <= got[450] <= 1
    for labels, expected in ((F.lit(True), 453 / 454), (F.lit(False), 1 / 454), (F.lit(None), 0.5)):
        scores = {r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
        assert len(scores) == 1 and abs(scores.pop() - expected) < 1e-6


def test_pipeline(spark, odd):
    out = corpus_pipeline.run(spark, odd)
    assert {"doc_id", "text", "shard", "slot"} <= set(out.columns)
    raw = spark.read.parquet(f"{odd}/documents.parquet")
    assert 0.5 * raw.count() < out.count() < 1.5 * raw.count()
    assert out.join(raw, "doc_id", "left_anti").filter("doc_id is not null").count() == 0


def test_stages_judge_each_row(spark, scratch_dir):
    """Rows without an id and rows that share one stay or go by their own text."""
    leak = prose(1, 30)
    texts = [(None, prose(2, 50)), (None, prose(2, 50)), (7, prose(3, 50)), (7, prose(3, 50)), (8, leak), (8, prose(4, 50)), (None, leak)]
    spark.createDataFrame(texts, "doc_id long, text string").repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    different = Counter(tuple(r) for r in corpus_pipeline.different_documents(spark, docs, scratch_dir).collect())
    assert sorted(t for _, t in different.elements()) == sorted({t for _, t in texts})
    clean = Counter(tuple(r) for r in corpus_pipeline.clean_documents(spark, docs, scratch_dir).collect())
    assert clean == Counter(row for row in texts if row[1] != leak)


def test_stages_on_empty_tables(spark, odd):
    """No documents give no documents; an empty benchmark leaves all."""
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd).count() == 0, name
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(docs, items).filter("n_hit > 0 or size(items) > 0").count() == 0


def test_empty_tables_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "token=abcdefgh1"), (1, "token=abcdefgh1"), (None, None)], "doc_id long, text string")  # a made-up token
    assert sorted(len(r.found) for r in scan_secrets(docs).collect()) == [0, 1, 1]
    assert sorted(r.n_words for r in count_tokens(docs, ["a"]).collect()) == [0, 1, 1]
    assert scan_secrets(docs.limit(0)).count() == count_tokens(docs.limit(0), ["a"]).count() == 0


def test_repeated_secrets_are_all_found():
    key = "wJalrXUtnFEMI/K7MDENG/bPxRfiCYzzFAKEKEY1"  # made up
    line = f"AWS_SECRET_ACCESS_KEY={key}\n"
    for text in (line * 2, line * 30, "x" * 385 + line * 2 + "y" * 385 + line):
        assert [text[start:end].endswith(key) for start, end, _, _ in find_secrets(text)] == [True] * text.count(key)


def test_near_copies_recall_against_all_pairs(spark):
    rnd, texts = random.Random(8), []
    for i in range(60):
        words = prose(5000 + i, 150).split()
        for _ in range(4):
            copy = list(words)
            for at in rnd.sample(range(150), rnd.randint(0, 4)):  # a similarity of about 0.75 to 1
                copy[at] = "other"
            texts.append(" ".join(copy))
    docs = table(spark, texts)
    rows = near_dedup._shingles(docs.select(F.col("doc_id").alias("id"), F.col("doc_id").alias("row"), "text")).collect()
    sets = {r.row: shingles_of(r) for r in rows}
    links = [(a, b) for a in sets for b in sets if a < b and a // 4 == b // 4 and near_dedup.similarity(*sets[a], *sets[b]) >= near_dedup.SIMILARITY]
    group = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(docs).collect()}
    assert len(links) > 100 and np.mean([group[a] == group[b] for a, b in links]) >= 0.9
    assert all(a // 4 == g // 4 for a, g in group.items())


def test_secrets_report_equals_plain_patterns(spark, scratch_dir):
    key = "0123456789abcdef" * 2
    texts = [
        None, "", "password = short", "token: abcdefgh1 and API-KEY=abcdefgh2 apikey='abcdefgh3'", f"é {key} AKIA{'Z9' * 8} {key}", f"secret={key}",
        prose(1, 3000) + f" passwd={key}", "AKIAABC",
    ]
    table(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    plain = [
        ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32),
    ]
    for r in queries.secrets(spark, scratch_dir).collect():
        found = [(m.start(), i, m.end(), kind) for i, (kind, p, group, least) in enumerate(plain) for m in re.finditer(p, texts[r.doc_id] or "") if len(m[group]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        counts = Counter(kind for *_, kind in found)
        assert (r.n_assign, r.n_access, r.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
