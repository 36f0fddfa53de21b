import re
from collections import Counter, defaultdict

import numpy as np

from cadenza.llm.source_terms import count_terms, source_divergence
from tests.llm.cases import odd_texts, prose

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(docs, least, top):
    """The same report, by counting whole vocabularies in dictionaries."""
    seen, groups = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        lang, source, terms = lang or "", source or "", TERM.findall((text or "").translate(LOWER))
        groups[lang, source].update(terms)
        seen[lang].update(set(terms))
    kept = {lang: [t for t, n in c.items() if n >= least] for lang, c in seen.items()}
    whole = defaultdict(Counter)
    for (lang, _), c in groups.items():
        whole[lang].update(c)

    def share(count, lang):
        total = sum(count[t] for t in kept[lang])
        return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept[lang])) for t in kept[lang]}

    out = set()
    for (lang, source), count in groups.items():
        p, q = share(count, lang), share(whole[lang], lang)
        pairs = []
        for (other_lang, other), c in groups.items():
            if other_lang == lang and other != source:
                r = share(c, lang)
                pairs.append((-sum(abs(p[t] - r[t]) for t in p), other.encode()))
        terms = [(q[t] - p[t], t.encode()) for t in p if count[t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


def cases():
    texts = odd_texts() + [prose(i, 80) for i in range(60)]
    docs = [(["en", "de", None][i % 3], f"s{i % 4}" if i % 7 else None, t) for i, t in enumerate(texts)]
    return docs + [("en", "hot", "Same words, same Words again")] * 60 + [("xx", "alone", None), ("xx", "apart", "rare")]


def report(spark, docs, **options):
    rows = spark.createDataFrame([(*d, 7, "own") for d in docs], "lang string, source string, text string, value int, term string")
    return [tuple(r) for r in source_divergence(rows, **options).collect()]


def test_equals_counting_in_dictionaries(spark):
    got = report(spark, cases(), min_docs=5, top=8)
    assert len(got) == len(set(got)) and set(got) == plain(cases(), 5, 8)


def test_terms_with_one_fingerprint_are_told_apart(spark):
    def few_bits(codes, starts):
        return np.add.reduceat(codes.astype(np.uint64), starts) % np.uint64(40)

    assert set(report(spark, cases(), min_docs=5, top=8, fingerprint=few_bits)) == plain(cases(), 5, 8)


def test_no_rows(spark):
    assert report(spark, []) == []


def test_counts_of_one_chunk():
    found = count_terms(["B a b", "", "a é1É"], np.array([7, 7, 8])).to_pylist()
    assert {(r["group"], r["term"], r["n"], r["docs"]) for r in found} == {(7, "b", 2, 1), (7, "a", 1, 1), (8, "a", 1, 1), (8, "é", 1, 1), (8, "É", 1, 1)}
