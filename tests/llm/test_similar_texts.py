import random
import re
import tracemalloc

import pytest

from cadenza.llm import similar_texts
from cadenza.llm.components import components
from cadenza.llm.similar_texts import keep_one_of_each, similar_groups
from cadenza.llm.textio import word_prints
from tests.llm.cases import documents, odd_texts, prose


def expected(texts, n, percent):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def near_copies(seed, n, edits):
    """Copies of one text in which up to ``edits`` words differ."""
    rng, words = random.Random(seed), prose(seed, 100).split(" ")
    out = []
    for _ in range(n):
        own = list(words)
        for _ in range(rng.randrange(edits + 1)):
            own[rng.randrange(len(own))] = f"w{rng.randrange(30)}"
        out.append(" ".join(own))
    return out


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (2, 60)])
def test_equals_comparing_all_pairs(spark, n, percent):
    rng = random.Random(n)
    shared = [prose(900 + k, 40) for k in range(6)]
    texts = [prose(k, rng.randrange(1, 150)) for k in range(60)] + near_copies(7, 120, 6) + near_copies(8, 30, 12)
    texts += [" ".join(rng.sample(shared, 4)) for _ in range(60)]  # whole texts of passages that others hold too
    texts += [prose(3, 80)] * 50 + odd_texts() + ["two words", "Two WORDS", "a b", "b a", "a"]
    rng.shuffle(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents(spark, texts).repartition(3), n, percent).collect()}
    assert got == expected(texts, n, percent)


def test_large_families_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK", 20)
    monkeypatch.setattr(similar_texts, "SAMPLES", 2)
    texts = near_copies(7, 150, 6) + near_copies(8, 60, 16) + near_copies(9, 30, 0) + odd_texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents(spark, texts).repartition(3)).collect()}
    assert got == expected(texts, 5, 80)


def test_keeps_one_row_of_each_group(spark):
    docs = documents(spark, [prose(1, 80), None, prose(1, 80), "", prose(2, 80), prose(2, 80) + " more"])
    kept = keep_one_of_each(docs)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_components(spark):
    rng = random.Random(1)
    pairs = [(k, k + 1) for k in range(100, 160)] + [(rng.randrange(50), rng.randrange(50)) for _ in range(25)] + [(7, 7), (200, 300), (300, 200)]
    group = {x: x for p in pairs for x in p if p[0] != p[1]}
    for _ in group:
        for a, b in pairs:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    found = components(spark.createDataFrame(pairs, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == group
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprints_of_words_take_little_memory():
    texts = [prose(k, 400) for k in range(1500)]
    word_prints(texts[:1])
    tracemalloc.start()
    words, text = word_prints(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(words) == len(text) == 400 * len(texts)
    assert peak < 16 * sum(map(len, texts))
