"""Small tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

WORDS = "the river of stone runs under bridge and mill while quiet birds watch from reeds near old gate".split()


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words in short lines, different for every seed."""
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(["", "", "s", "er", "ing"]) for _ in range(n)]
    return "\n".join(" ".join(words[k:k + 12]) + "." for k in range(0, n, 12))


def odd_texts() -> list[str | None]:
    return [None, "", " \n\t ", "one", "Zwei Wörter", "日本語 テキスト\u3000です", "a\x00b\x1cc\x85d", "it's we'll 's 'S x'", "😀 é ñ" * 3,
            "x" * 30_000, "ab " * 20_000, prose(1, 4_000), prose(2, 60), prose(2, 60), "\n\n  trailing  \n"]


def documents(spark, texts, **extra):
    """Documents with these texts and a few columns whose names clash with those that operators make."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), i, "own", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "component_id long, quality string, lm_score double")
