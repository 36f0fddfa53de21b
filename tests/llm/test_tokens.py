import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from cadenza.llm import token_files, word_bpe
from cadenza.llm.pretokens import distinct_tokens
from cadenza.session import fresh_dir
from tests.llm.cases import documents, odd_texts, prose

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_pretokens_equal_the_pattern():
    rng, letters = random.Random(1), "'stmdrevl  \n\t5a.é²\x85\u3000!'"
    for _ in range(3000):
        texts = ["".join(rng.choices(letters, k=rng.randrange(9))) or None for _ in range(4)]
        words, _, tokens, counts = distinct_tokens(texts)
        want = [regex.findall(PATTERN, t or "") for t in texts]
        assert [words[i] for i in tokens] == [w for own in want for w in own] and counts.tolist() == list(map(len, want))


def test_encoding_and_decoding(spark, folder):
    texts = odd_texts() + [prose(k, 50) for k in range(20)]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id = 12"))  # a repeated row
    ranks = word_bpe.read_ranks(f"{folder}/{word_bpe.RANKS}")
    usual = tiktoken.Encoding("usual", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = word_bpe.tokenize(docs, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(texts)), 12])
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == usual.encode_ordinary(text) and r.n_tokens == len(r.ids)
        assert r.ids_sha256 == sha256(np.array(r.ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == sha256(text.encode()).hexdigest()
    assert word_bpe.tokenize(docs.limit(0), folder).count() == 0


def test_grammar_round_trip():
    rng = np.random.default_rng(0)
    for n in (1, 2, 50, 5000):
        ids = rng.integers(0, 6, n)
        ends = np.unique(np.append(rng.integers(1, n + 1, 5), n))
        rules, spans, symbols, symbol_ends = token_files.compress(ids, ends, 10)
        assert token_files.expand(symbols, rules, 10).tolist() == ids.tolist()
        assert [len(token_files.expand(np.array([10 + k]), rules, 10)) for k in range(len(rules))] == spans.tolist()
        begins = [0, *symbol_ends[:-1]]
        assert [len(token_files.expand(symbols[a:b], rules, 10)) for a, b in zip(begins, symbol_ends)] == np.diff(ends, prepend=0).tolist()
    assert len(symbols) < 0.5 * 5000


def test_files_hold_what_the_tokenizer_gives(spark, folder):
    texts = odd_texts() + [prose(k, 50) for k in range(20)]
    docs, path = documents(spark, texts).repartition(5), fresh_dir(spark, "tokens")
    token_files.write_token_table(docs, token_files.read_vocabulary(f"{folder}/{token_files.VOCABULARY}"), path)
    tokenizer = Tokenizer.from_file(f"{folder}/{token_files.VOCABULARY}")
    tokenizer.encode_special_tokens = True
    rows, start = {r.doc_id: r for r in token_files.read_token_table(spark, path).collect()}, 0
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    for i, ids in enumerate(want):
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    for block in spark.read.parquet(path).collect():
        for place, doc in enumerate(block.doc_ids):
            assert token_files.read_text(block.asDict(), place).tolist() == want[doc]


def test_no_texts(spark, folder):
    path = fresh_dir(spark, "tokens")
    token_files.write_token_table(documents(spark, []), {b"a": 0}, path)
    assert token_files.read_token_table(spark, path).count() == 0


def test_long_copies_become_few_symbols():
    ids = np.tile(np.arange(1, 4097, dtype=np.uint32), 20)
    rules, spans, symbols, ends = token_files.compress(ids, np.arange(1, 21) * 4096, 5000)
    assert len(symbols) == 20 and spans.max() == 4096 and ends.tolist() == list(range(1, 21))
    assert (token_files.expand(symbols, rules, 5000) == ids).all()


def test_rare_pairs_are_counted_once(monkeypatch):
    rng, counted, sort = np.random.default_rng(0), [], np.sort
    ids = np.append(rng.permutation(20000) + 300, np.tile(np.arange(256), 8)).astype(np.uint32)
    monkeypatch.setattr(np, "sort", lambda x: counted.append(len(x)) or sort(x))
    rules, _, symbols, _ = token_files.compress(ids, np.arange(20000, len(ids) + 1, 256), 30000)
    assert len(counted) > 8 and sum(counted) < 1.5 * len(ids)
    assert len(symbols) == 20008 and (token_files.expand(symbols, rules, 30000) == ids).all()


def test_lists_of_words_are_encoded_word_by_word(folder):
    vocabulary = token_files.read_vocabulary(f"{folder}/{token_files.VOCABULARY}")
    words = ["a", "0", " a", "\n", "\n\n", "00", "aa", " \n\t", "0", "é²", "\x00", " the", "<|endoftext|>", "'s"]
    ids, ends = token_files.encode_words(token_files.list_encoder(vocabulary), words)
    one = word_bpe.word_encoder(vocabulary)
    assert [x.tolist() for x in np.split(ids, ends)] == [*map(one.encode_ordinary, words), []]
    assert [len(x) for x in token_files.encode_words(token_files.list_encoder(vocabulary), [])] == [0, 0]
