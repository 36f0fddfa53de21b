import random
import re

from pyspark.sql import functions as F

from cadenza.llm.personal_data import KINDS, find_spans, luhn, mask, mask_personal_data, personal_data_report, plain_spans
from tests.llm.cases import documents, odd_texts

# All addresses and numbers here are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def slow(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) <= 255
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((m.start(), KINDS.index(kind), m.end()))
    return sorted(found)


def test_plain_spans_equal_the_patterns():
    rng = random.Random(0)
    parts = ["a", "b.c", "@", ".", "-", "_", " ", "1", "255", "0256", "4111 1111 1111 1111", "+1 (555) 010-0199", "+", "x@y.zz", "10.0.0.1", "é", "(", "5105105105105100"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert plain_spans(text) == slow(text), text


def test_disguised_identifiers():
    for text, kind, shown in [
        ("write to jane.roe (at) mail [dot] example (dot) com today", "email", "jane.roe (at) mail [dot] example (dot) com"),
        ("jane at example dot com, please", "email", "jane at example dot com"),
        ("mail jane@exаmple.com now", "email", "jane@exаmple.com"),  # with a Cyrillic letter
        ("host ten is 10 dot 0 dot 0 dot 17 here", "ip", "10 dot 0 dot 0 dot 17"),
        ("call plus one five five five zero one zero zero one nine nine or not", "phone", "plus one five five five zero one zero zero one nine nine"),
        ("card ４１１１ 1111 1111 1111!", "card", "４１１１ 1111 1111 1111"),
        # One spelled piece, and nothing else in the text that hints at a disguise.
        ("call plus 1 555 010 0199 now", "phone", "plus 1 555 010 0199"),
        ("card 4111 1111 1111 111 one", "card", "4111 1111 1111 111 one"),
        ("host 10.0.0.seven", "ip", "10.0.0.seven"),
        ("host 10.0.0.fıve", "ip", "10.0.0.fıve"),  # with a dotless i
    ]:
        plain, added = find_spans(text)
        assert [(KINDS[k], text[a:b]) for a, k, b in added] == [(kind, shown)], text
        assert plain_spans(text) == plain and shown not in mask(text)


def test_clean_texts_stay(spark):
    for text in ["we met at noon", "look at example.com", "one two three four", "the dot at the end", "Привет, мир. Это просто текст", "at dot at dot at"]:
        assert find_spans(text) == ([], []) and mask(text) == text
    docs = documents(spark, [*odd_texts(), "a x@y.zz b", "9" * 200_000, "a" * 200_000 + "@", "1.1." * 50_000])
    out = mask_personal_data(docs)
    assert out.schema["text"].dataType == docs.schema["text"].dataType and out.columns == docs.columns and out.count() == docs.count()
    rows = {r.doc_id: r for r in out.collect()}
    assert rows[0].text is None and rows[15].text == "a <EMAIL> b" and rows[15].n_chars == 11
    report = docs.select("doc_id", personal_data_report(F.col("text")).alias("r")).where("doc_id = 15").first().r
    assert (report.n_email, report.spans) == (1, "email:2:8")
    assert mask_personal_data(docs.limit(0)).count() == 0
