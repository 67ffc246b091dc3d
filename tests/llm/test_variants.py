"""Spelling variants, fingerprints and conversation repair against brute-force versions.

All words, texts and chat turns below are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import product

import numpy as np
import xxhash
from pyspark.sql import functions as F

from salesmart.llm import conversations, simhash, spelling, tiles


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_variants(texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter()
    for text in texts:
        counts.update(w for w in "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in text or "").translate(lower).split() if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    forms = {}
    for word in counts:
        others = sorted((-counts[w], w) for w in counts if near(w, word))
        forms[word] = (len(others), others[0][1] if others and -others[0][0] >= 2 * counts[word] else None)
    out = set()
    for word, (n_near, form) in forms.items():
        root = word
        while forms[root][1]:
            root = forms[root][1]
        out.add((word, form, root, counts[word], n_near, counts.get(form)))
    return out


def test_spelling_variants(spark, monkeypatch):
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abÉß", k=rnd.randint(4, 8))) for _ in range(400)]
    texts = [" ".join(rnd.choices(words, [1 / (i + 1) for i in range(len(words))], k=60)) for _ in range(120)]
    texts += [None, "", "Water water WATER, waters waters waters; ÉCOLE_école", "xyzzy-" * 50_000, "aaaaa " * 3, "aaaaaa " * 7]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(4)
    expected = expected_variants(texts)
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected
    monkeypatch.setattr(spelling, "TILE", 7)  # large groups are split over several tiles
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_tiles_keep_all_pairs_together(spark):
    members = spark.range(100).select((F.col("id") % 3 % 2).alias("group"), F.col("id").alias("item"))
    found = Counter()
    for tile in tiles.tiled(members, "group", "item", 10).groupBy("tile").agg(F.collect_list(F.struct("group", "item", "part", "across")).alias("own")).collect():
        for a, b in product(tile.own, tile.own):
            found[a.item, b.item] += a.item < b.item and (not a.across or a.part != b.part)
    assert {pair for pair, n in found.items() if n} == {(a, b) for a in range(100) for b in range(a + 1, 100) if a % 3 % 2 == b % 3 % 2}
    assert max(found.values()) == 1


def expected_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark, monkeypatch):
    rnd = random.Random(4)
    texts = [None, "", " \n\t", "One", "one two", "É x y A b C d", *(" ".join(rnd.choices(["Ab", "b\nc", "ça", "d"], k=n)) for n in range(30))]
    monkeypatch.setattr(simhash, "PIECE_BYTES", 5)  # texts are read in short pieces
    monkeypatch.setattr(simhash, "HASHES_AT_ONCE", 3)
    assert [simhash.fingerprint((t or "").encode()) for t in texts] == [expected_fingerprint(t) for t in texts]


def components(prints):
    left, out = set(prints), {}
    while left:
        group, queue = [], [left.pop()]
        while queue:
            group.append(queue.pop())
            close = {p for p in left if (p ^ group[-1]).bit_count() <= 4}
            left -= close
            queue += close
        out |= dict.fromkeys(group, min(group))
    return out


def test_all_close_fingerprints_are_connected(spark, monkeypatch):
    rnd = random.Random(5)
    prints = [0, (1 << 64) - 1]
    for _ in range(150):
        prints.append(rnd.getrandbits(64))
        for _ in range(rnd.choice([1, 2, 60])):
            prints.append(rnd.choice(prints[-3:]) ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 7))))
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    expected = components(prints)
    for tile in (simhash.TILE, 20):
        monkeypatch.setattr(simhash, "TILE", tile)
        links = [tuple(int(np.int64(x).astype(np.uint64)) for x in r) for r in simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long").distinct()).collect()]
        assert all((a ^ b).bit_count() <= 4 for a, b in links)
        parent = {p: p for p in prints}

        def root(p):
            while parent[p] != p:
                p = parent[p]
            return p

        for a, b in links:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        assert {p: root(p) for p in prints} == expected


def test_simhash_groups(spark):
    texts = {7: "a b c d e", 3: "A  b\nc d e", 9: None, 8: "", 5: "quite another text than that", None: "a b c d e"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] * 2, "doc_id long, text string, fingerprint string")
    rows = simhash.simhash_groups(docs).collect()
    assert Counter((r.doc_id, r.component_id) for r in rows) == {(7, 3): 2, (3, 3): 2, (None, 3): 2, (9, 8): 2, (8, 8): 2, (5, 5): 2}
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def cheapest(turns, inserts=3):
    """The least (cost, audit) over all edits of ``turns`` with up to ``inserts`` inserted turns."""
    best = []

    def go(at, last, cost, audit, left):
        if at == len(turns) and last in ("", "a"):
            best.append((cost, audit))
        due = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        if left:
            go(at, due, cost + 2, audit + "I", left - 1)
        if at < len(turns):
            initial, fault = turns[at]
            go(at + 1, last, cost + 3, audit + "D", left)
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                if initial == due or (initial == "s" and last == ""):
                    go(at + 1, initial, cost, audit + "K", left)
                go(at + 1, due, cost + 2, audit + "R", left)

    go(0, "", 0, "", inserts)
    return min(best)


def test_repairs_are_the_lightest(monkeypatch):
    rnd = random.Random(6)
    for block in (256, 2, 1):
        monkeypatch.setattr(conversations, "BLOCK", block)
        for _ in range(300):
            turns = [conversations.Turn(rnd.choice(["s", "u", "u", "a", "a", "", " "]), rnd.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rnd.randint(0, 5))]
            repair = conversations.Repair()
            for turn in turns:
                repair.add(turn)
            assert repair.finish() == cheapest(turns), (block, turns)


def test_conversation_report(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "What is this?"), (2, 0, "user", "What is this?"), (2, 3, "user", "A test"), (2, 4, "assistant", " \n"), (2, None, None, None),
        (None, 5, "assistant", "Yes. "), (None, 9, "assistant", "No."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, audit string").repartition(3)
    every = spark.createDataFrame([(1,), (2,), (3,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(turns, every).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:Hi.\nassistant:Hello!")),
        2: (2, 2, 1, 1, 3, 12, "DKDRD", sha("user:What is this?\nassistant:A test")),
        3: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (3, 0, 0, 0, 1, 2, "RK", sha("user:Yes. \nassistant:No.")),
    }
    assert conversations.repair_report(turns.limit(0), every.limit(0)).count() == 0


def test_long_conversations_are_repaired_in_blocks(spark):
    turns = spark.range(3001).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    row = conversations.conversation_repairs(turns).first()
    assert (row.cost, row.audit) == (2, "K" * 3001 + "I")
