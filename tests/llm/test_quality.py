import re
import tracemalloc

import numpy as np
import pyarrow as pa

from cadenza.llm.quality import fit_accuracies, fit_rules, judge_quality, keep_good, measure, text_measures
from tests.llm.cases import documents, odd_texts, prose


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    again = {w for w in windows if windows.count(w) > 1} if len(windows) < 3000 else {w for w, n in __import__("collections").Counter(windows).items() if n > 1}
    covered = {k + j for k, w in enumerate(windows) if w in again for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_their_definition():
    for text in [*odd_texts(), "a b c d a b c\na b c", "x x x x", "# | # |\n# |\n# |", prose(5, 300) + prose(5, 30)]:
        assert measure(text)[:5] == plain(text), text and text[:40]


def test_accuracies_are_found_from_agreement():
    rng = np.random.default_rng(0)
    good = rng.random(20_000) < 0.7
    true = np.array([0.95, 0.9, 0.8, 0.65])
    votes = np.where(rng.random((20_000, 4)) < true, 1, -1) * np.where(good, 1, -1)[:, None]
    votes[rng.random(votes.shape) < 0.2] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    share, accuracy = fit_accuracies(patterns.astype(float), counts)
    assert abs(share - 0.7) < 0.03 and np.abs(accuracy - true).max() < 0.03


def test_keeps_prose_and_drops_junk(spark):
    clean = [prose(k, 80 + k) for k in range(60)]
    junk = [" ".join(w + "$$$" for w in prose(k, 90).split()) for k in range(100, 106)]
    tables = [" | ".join(prose(k, 90).split()) for k in range(110, 116)]
    docs = documents(spark, clean + junk + tables + odd_texts())
    kept = keep_good(docs)
    assert kept.schema == docs.schema
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(60)) <= ids and not ids & set(range(60, 78))
    judged = judge_quality(docs)
    assert judged.count() == docs.count()
    assert judge_quality(docs.limit(0)).count() == 0


def test_texts_are_measured_once_for_the_fit(spark, monkeypatch):
    plans, docs = [], documents(spark, odd_texts())

    def spy(df, made=type(docs).toPandas):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return made(df)

    monkeypatch.setattr(type(docs), "toPandas", spy)
    fit_rules(docs)
    assert len(plans) == 1 and plans[0].count("text_measures(") == 1


def test_verdict_equals_the_posterior_of_each_text(spark):
    texts = [prose(k, 60 + k) for k in range(40)] + [" ".join(w + "$" for w in prose(k, 90).split()) for k in range(8)] + odd_texts()
    docs = documents(spark, texts + texts[:3])  # with repeated rows
    share, accuracy = fit_rules(docs)
    for r in judge_quality(docs).collect():
        q, odds = r.quality, np.log(share / (1 - share))
        words = max(q.n_words, 1)
        votes = {"few_symbols": -1 if q.n_symbols > 0.1 * words else 1 if q.n_symbols < 0.02 * words else 0,
                 "mostly_letters": -1 if q.letter_share < 0.8 else 1 if q.letter_share > 0.9 else 0,
                 "few_lone_marks": -1 if q.n_lone_marks > 0.1 * words else 0,
                 "usual_word_length": -1 if not 3 <= q.word_chars / words <= 12 else 0,
                 "few_repeated_lines": -1 if q.n_dup_lines > 0.3 * q.n_lines else 0,
                 "few_repeated_words": -1 if q.n_repeat_words > 0.4 * words else 0}
        odds += sum(v * np.log(accuracy[k] / (1 - accuracy[k])) for k, v in votes.items())
        failed = q.n_words < 50 or q.n_repeat_words > 0.5 * q.n_words
        assert q.kept == (not failed and odds >= 0) and abs(q.probability - 1 / (1 + np.exp(-odds))) < 1e-9


def test_measuring_a_batch_takes_less_memory_than_its_texts():
    texts = pa.array([prose(k, 400) for k in range(1500)] + [None])
    tracemalloc.start()
    found = text_measures.func(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [x["n_words"] for x in found.to_pylist()] == [400] * 1500 + [0]
    assert peak < texts.nbytes
