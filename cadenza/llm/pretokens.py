"""Split texts into the pre-tokens of byte-level BPE, all texts of a chunk at once.

The split is that of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found from the characters' classes with array operations; a regular expression engine takes several
times as long.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import regex

from cadenza.llm.textio import piece_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)


@cache
def _classes() -> np.ndarray:
    table = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, range(0xD800))) + "\n" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for kind, name in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(name, every):
            table[run.start():run.end()] = kind
    table[0xD800:0xE000] = OTHER
    return table


def token_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin in the code points of all texts, which begin at ``text_starts``."""
    n = len(codes)
    if n == 0:
        return np.zeros(0, np.int64)
    kind = _classes()[codes]
    begins = np.ones(n + 4, bool)
    begins[1:n] = kind[1:] != kind[:-1]
    opens = np.zeros(n + 4, bool)
    opens[text_starts[text_starts < n]] = True
    opens[n:] = True
    begins |= opens
    # The last white space before a word stands alone, or leads the word if it is a blank.
    after = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~opens[1:n]) + 1
    begins[after - 1] = True
    begins[after] = codes[after - 1] != 32
    # 's, 't, 'm, 'd, 're, 've, 'll where a token begins with the apostrophe.
    marks = np.flatnonzero((codes == 39) & begins[:n])
    if len(marks):
        padded = np.concatenate([codes, np.zeros(3, codes.dtype)])
        one, two = padded[marks + 1], padded[marks + 2]
        own, both = ~opens[marks + 1], ~opens[marks + 1] & ~opens[marks + 2]
        short = own & np.isin(one, [ord(c) for c in "stmd"])
        long = both & np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")])
        begins[marks[short | long] + 1] = False
        begins[marks[short] + 2] = True
        begins[marks[long] + 3] = True
    return np.flatnonzero(begins[:n])


def distinct_tokens(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pre-tokens of the texts, their fingerprints, the tokens as places in that list, and each text's count.

    The tokens of all texts follow each other; joined, they are the texts.
    """
    own = [t or "" for t in texts]
    sizes = np.fromiter(map(len, own), np.int64, len(own))
    joined = "".join(own)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    text_starts = np.cumsum(sizes) - sizes
    starts = token_starts(codes, text_starts)
    found = pa.array(piece_hashes(codes, starts)).dictionary_encode()
    hashes, tokens = found.dictionary.to_numpy(), found.indices.to_numpy()
    first = np.flatnonzero(np.diff(np.maximum.accumulate(tokens), prepend=-1))  # places are given in order of appearance
    ends = np.append(starts[1:], len(codes))
    words = [joined[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    counts = np.searchsorted(starts, text_starts + sizes) - np.searchsorted(starts, text_starts)
    return words, hashes, tokens, counts


def gather(flat: np.ndarray, ends: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``flat`` that end at ``ends[places]``, joined in the order of ``places``, and each run's length."""
    sizes = np.diff(ends, prepend=0)
    length = sizes[places]
    offset = np.repeat(ends[places] - np.cumsum(length), length)
    return flat[offset + np.arange(len(offset))], length
