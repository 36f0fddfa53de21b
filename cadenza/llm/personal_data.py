"""Find and mask e-mail addresses, IP addresses, card and phone numbers, disguised ones among them.

Plain identifiers are found as they stand.  Then transducers rewrite the text: look-alike letters and
digits become ASCII, spelled digits become figures, and "(at)", " at ... dot " and the like become "@" and
".".  Each rewriting keeps track of where its characters came from, so identifiers found in the rewritten
text are reported as spans of the original.  Whole texts are read, in time linear in their length.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cadenza.llm.textio import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind as a place in KINDS, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_DIGIT = rf"(?:{'|'.join(DIGIT_WORDS)})"
_OPEN, _CLOSE = r"\s?[(\[{<]\s?", r"\s?[)\]}>]\s?"
_DOT = rf"(?:{_OPEN}(?:dot|\.){_CLOSE}|\sdot\s)"
_AT = rf"(?:{_OPEN}(?:at|@){_CLOSE}|\sat\s(?=[A-Za-z0-9-]{{1,63}}{_DOT}))"
_REWRITES = re.compile(
    rf"(?P<digits>\b{_DIGIT}(?:[\s,-]{{1,3}}{_DIGIT})*\b)|(?P<plus>\bplus\s(?=[0-9]|{_DIGIT}\b))|(?P<at>{_AT})|(?P<dot>{_DOT})",
    re.IGNORECASE)

#: Cyrillic and Greek letters, each followed by the Latin letter that it looks like.
_LOOKALIKES = dict("аa еe оo рp сc хx уy іi јj ѕs ԁd һh ӏl кk мm тt вb нh АA ВB ЕE КK МM НH ОO РP СC ТT ХX ІI ЅS ЈJ "
                   "οo ρp νv αa ιi ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX".split())
_LOOKALIKES |= dict("ıi İI ſs".split())  # forms of i and s that patterns without regard to case match too
_LOOKALIKES |= {chr(0xFF01 + k): chr(0x21 + k) for k in range(94)}  # full-width forms
_LOOKALIKES |= {chr(zero + k): str(k) for zero in (0x660, 0x6F0, 0x966) for k in range(10)}  # other digits
_FOLD = str.maketrans(_LOOKALIKES)


def luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts twice, as a sum of its digits."""
    doubled = digits[-2::-2]
    return (sum(map(int, digits[-1::-2])) + sum(int(d) * 2 - 9 * (d > "4") for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def plain_spans(text: str) -> list[Span]:
    """Identifiers as they stand, leftmost first and without overlap within each kind."""
    found = []
    floor, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > floor and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                found.append((start, 0, domain.end()))
                floor = domain.end()
        at = text.find("@", at + 1)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def rewrite(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text without disguises, and for each rewritten piece its start and end in the new and the old text."""
    text, parts, pieces, old, new = text.translate(_FOLD), [], [], 0, 0
    for m in _REWRITES.finditer(text):
        kind = m.lastgroup
        put = {"at": "@", "dot": ".", "plus": "+"}.get(kind) or "".join(
            str(DIGIT_WORDS.index(w.lower())) for w in re.findall(_DIGIT, m[0], re.IGNORECASE))
        new += m.start() - old
        parts += [text[old:m.start()], put]
        pieces.append((new, new + len(put), m.start(), m.end()))
        old, new = m.end(), new + len(put)
    return "".join([*parts, text[old:]]), pieces


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only the rewritten text shows, as spans of the original, clear of the plain ones."""
    clear, pieces = rewrite(text)
    if clear == text:
        return []
    begins, found = [p[0] for p in pieces], []

    def source(at: int, end: bool) -> int:
        """Where the character at ``at`` begins, or ends, in the original."""
        k = bisect_right(begins, at) - 1
        if k < 0:
            return at + end
        _, new_end, old, old_end = pieces[k]
        if at < new_end:
            return old_end if end else old
        return old_end + at - new_end + end

    taken = sorted((a, b) for a, _, b in plain)
    starts, reach = [a for a, _ in taken], []
    for _, b in taken:
        reach.append(max(b, reach[-1] if reach else 0))
    for start, kind, end in plain_spans(clear):
        a, b = source(start, False), source(end - 1, True)
        before = bisect_right(starts, b - 1)
        if not before or reach[before - 1] <= a:
            found.append((a, kind, b))
    return found


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain and disguised identifiers of a text; none in a null or empty one."""
    plain = plain_spans(text or "")
    return plain, disguised_spans(text or "", plain)


def mask(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind, such as ``<EMAIL>``; overlapping ones as one."""
    if text is None:
        return None
    parts, at = [], 0
    for start, kind, end in sorted(sum(find_spans(text), [])):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


REPORT = StructType([StructField(f"n_{kind}", LongType()) for kind in KINDS] + [
    StructField("base_sha256", StringType()), StructField("spans", StringType()), StructField("n_disguised", LongType())])


@F.pandas_udf(REPORT)
def personal_data_report(texts: pd.Series) -> pd.DataFrame:
    """Counts of plain identifiers by kind, a digest of their spans, all spans, and the number of disguised ones."""
    rows = []
    for plain, added in map(find_spans, texts):
        kinds = [kind for _, kind, _ in plain]
        rows.append((*map(kinds.count, range(4)), hashlib.sha256(_written(plain).encode()).hexdigest(), _written(plain + added), len(added)))
    return pd.DataFrame(rows, columns=REPORT.names)


@F.pandas_udf(StringType())
def masked(texts: pd.Series) -> pd.Series:
    return pd.Series([mask(x) for x in texts], dtype=object)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with identifiers in ``text`` masked; ``n_chars``, if there, counts the new text."""
    out = docs.withColumn("text", masked("text"))
    return out.withColumn("n_chars", F.length("text").cast(out.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers in every document: counts, and spans in code points as ``kind:start:end``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return docs.select("doc_id", personal_data_report("text").alias("r")).select("doc_id", "r.*")
