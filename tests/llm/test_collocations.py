"""Phrase mining against a plain count, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from souk.llm import collocations as module
from souk.llm.collocations import WordIndex, collocations

SCHEMA = "doc_id long, text string, lang string, a string, phrase string"  # two columns that clash with the operator's own


def plain(rows, min_count, top, covered=50):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        wanted = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for phrase, a in wanted.items():
            if len(phrase) == 2 and any(100 * b >= covered * a and phrase in (q[:2], q[1:]) for q, b in wanted.items() if len(q) == 3):
                continue
            cuts = [(1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def document_rows():
    rng = random.Random(13)
    vocabulary = ["the", "of", "New", "york", "é", "中文", "x", "-", "big\x00", "Z"]
    texts = [rng.choice([" ", "\t "]).join(rng.choices(vocabulary, k=rng.randint(0, 12))) + rng.choice([".", ",", "\n", ""]) + " new york times" for _ in range(400)]
    texts += [None, "", " \t", "...", "a", "of the " * 20_000, "same row twice here", "same row twice here"]
    return [(k, text, rng.choice(["en", "de", None]), "x", None) for k, text in enumerate(texts)]


def test_index_counts_every_phrase():
    sequence = np.array([0, 1, 2, 1, 2, 3, 0, 2, 1, 2, 0])
    index = WordIndex(sequence)
    single = index.single_words()
    assert single[2].tolist() == [3, 4, 1]
    left, pairs = index.extend(single, to_left=True)
    names = list(zip(left.tolist(), single[3][pairs[3]].tolist(), strict=True))
    assert dict(zip(names, pairs[2].tolist(), strict=True)) == {(1, 2): 3, (2, 1): 2, (2, 3): 1}
    right, triples = index.extend(pairs, to_left=False)
    assert {(*names[k], w): n for k, w, n in zip(triples[3].tolist(), right.tolist(), triples[2].tolist(), strict=True)} == {(1, 2, 1): 1, (2, 1, 2): 2, (1, 2, 3): 1}


def test_equals_plain_counts(spark, monkeypatch):
    rows = document_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(tuple(r) for r in collocations(docs).collect()) == plain(rows, 10, 2000)
    monkeypatch.setattr(module, "SHARD_BYTES", 100)
    assert sorted(tuple(r) for r in collocations(docs, min_count=2, top=50).collect()) == plain(rows, 2, 50)


def test_empty_tables(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, "x", None)], SCHEMA)).count() == 0
