"""The quality and training-mix queries over whole tables, against labels and plain Python."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict

from salesmart.llm.queries import GOOD_SCORE, quality_scores, training_mix


def test_quality_scores_rank_labels_that_were_held_out(spark, sf001):
    got = {r.doc_id: r for r in quality_scores(spark, sf001).collect()}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id").collect()
    assert len(got) == len(docs) and got.keys() == {r.doc_id for r in docs}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got.values())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= GOOD_SCORE) for r in got.values())
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null").collect()
    good, bad = ([got[r.doc_id].score for r in labels if r.doc_id in got and got[r.doc_id].held_out and r.quality == q] for q in (1, 0))
    assert good and bad
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) >= 0.95 * len(good) * len(bad)


def test_training_mix_repeats_whole_documents_at_their_sources_rate(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    copies = defaultdict(list)
    for r in training_mix(spark, sf001).collect():
        assert (r.text, r.source, r.lang) == (docs[r.doc_id].text, docs[r.doc_id].source, docs[r.doc_id].lang)
        copies[r.doc_id].append(r.copy)
    assert all(sorted(c) == list(range(1, len(c) + 1)) for c in copies.values())

    size, members = defaultdict(int), defaultdict(list)
    for r in docs.values():
        size[r.source] += len((r.text or "").encode()) + 1
        members[r.source].append(r.doc_id)
    roots = sum(math.sqrt(s) for s in size.values())
    for source, own in members.items():
        expected = len(own) * math.sqrt(size[source]) / roots * sum(size.values()) / size[source]
        assert abs(sum(len(copies[i]) for i in own if i in copies) - expected) < 5 * math.sqrt(expected) + 1
