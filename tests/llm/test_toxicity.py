import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm.toxicity import BUCKET_BITS, FOLD, PASSAGE, SIZES, SubwordModel, score_toxicity, text_scores, train
from tests.llm.cases import documents, odd_texts, prose

INSULTS = "blockhead nitwit dimwit numbskull".split()  # made up to stand for toxic words


def with_insult(seed: int, word: str | None = None) -> str:
    words = prose(seed, 150).split(" ")
    words.insert(seed * 7 % len(words), word or random.Random(seed).choice(INSULTS))
    return " ".join(words)


def train_on(labelled, *bound):
    """Train on rows of text and label, kept apart and numbered as documents and their labels are."""
    rows = [(i, r.text, r.label) for i, r in enumerate(labelled.collect())]
    whole = labelled.sparkSession.createDataFrame(rows, "doc_id long, text string, label long")
    return train(whole.select("doc_id", "text"), whole.select("doc_id", "label"), *bound)


def test_held_out_accuracy_and_misspelt_words(spark):
    rows = [(prose(k, 150), 0) for k in range(300)] + [(with_insult(k), 1) for k in range(300, 500)] + [(None, 1), ("", 0), ("x", None)]
    model = train_on(spark.createDataFrame(rows, "text string, label int"))
    texts = [prose(k, 400) for k in range(1000, 1060)] + [with_insult(k) for k in range(1100, 1160)]
    texts += [with_insult(k, "blockheaads") for k in range(1200, 1210)] + odd_texts()
    scored = {r.doc_id: r.toxicity for r in score_toxicity(documents(spark, texts), model).collect()}
    score = np.array([scored[i] for i in range(len(texts))])
    assert ((score >= 0) & (score <= 1)).all()
    assert (score[:60] < 0.5).mean() > 0.95 and (score[60:120] >= 0.5).mean() > 0.95 and (score[120:130] >= 0.5).mean() > 0.7


def test_without_labels_or_texts(spark):
    model = train_on(spark.createDataFrame([], "text string, label int"))
    assert [r.toxicity for r in score_toxicity(documents(spark, ["a b"]), model).collect()] == [0.5]
    assert score_toxicity(documents(spark, ["a"]).limit(0), model).count() == 0


def texts_read(monkeypatch, labelled, *bound):
    """The texts that training reads."""
    read = []
    monkeypatch.setattr(SubwordModel, "fit", lambda self, texts, labels: read.extend(texts))
    train_on(labelled, *bound)
    return read


def test_training_reads_ten_megabytes_in_full(spark, monkeypatch):
    labelled = spark.range(1000).select(F.repeat(F.format_string("%09d ", "id"), F.lit(1000)).alias("text"), (F.col("id") % 2).alias("label"))
    assert len(texts_read(monkeypatch, labelled)) == 1000


def test_copies_of_a_text_count_once(spark, monkeypatch):
    rows = [("a copied text", 1)] * 500 + [(f"text number {k:02}", k % 2) for k in range(20)] + [("a copied text", 0)]
    read = texts_read(monkeypatch, spark.createDataFrame(rows, "text string, label int"), 20 * 14 + 2 * 13)
    assert sorted(read) == ["a copied text"] * 2 + [f"text number {k:02}" for k in range(20)]


def test_score_equals_the_worst_passage_by_hand(spark):
    weights, text = np.random.default_rng(0).normal(size=1 << BUCKET_BITS), prose(3, 90)
    whole, worst = f" {text}".encode(), -np.inf
    for start in range(0, len(whole), PASSAGE):
        grams = []
        for size in SIZES:
            for at in range(start, min(start + PASSAGE, len(whole))):
                own = bytes(FOLD.astype(np.uint8)[list(whole[at:at + size].ljust(size))])
                if b" " not in own[1:size - 1]:
                    code = 0
                    for c in own:
                        code = (code * 0x100000001B3 + c) % 2**64
                    grams.append(weights[(code + size - 1) * 0x9E3779B97F4A7C15 % 2**64 >> 64 - BUCKET_BITS])
        worst = max(worst, np.mean(grams) if grams else 0.0)
    assert text_scores([text], weights, 0.25)[0] == pytest.approx(1 / (1 + np.exp(-worst - 0.25)))
