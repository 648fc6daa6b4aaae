"""Secrets in whole texts: known forms, and strings that nothing around them explains."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from popstrat.tables import table_path

KINDS = ("assign", "access", "hex", "novel")

ASSIGNED = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Words before which or after which a credential may stand, and how far from it.
SENSITIVE = re.compile(r"(?i:passw|secret|token|api.?key|credential|private.?key|authorization|bearer|signature|pwd)", re.ASCII)
REACH = 60
SHORTEST = 12
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=~-]{{{SHORTEST},}}", re.ASCII)
#: From one line of a wrapped key to the next, which code may quote, indent or join by a written-out line end.
NEXT_LINE = r"""(?=[\x20\t"'+,\\]{0,20}(?:[\r\n]|\\[rn]))(?:\\[rn]|[\s"'+,>#\\])++"""
#: A long string and those on the lines directly after it.  Two short lines may end a key: its rest and a checksum.
#: They are told from other text by what stands around them: more long lines before, or the end mark after.
WRAPPED = re.compile(
    rf"(?<![A-Za-z0-9+/_=~-])[A-Za-z0-9+/_=~-]{{32,}}+({NEXT_LINE}[A-Za-z0-9+/_=~-]{{32,}}+)*+"
    rf"(?:{NEXT_LINE}(?:[A-Za-z0-9+/=]++(?={NEXT_LINE}-----END)"
    r"""|(?(1)(?=[A-Za-z]*[0-9+/=])[A-Za-z0-9+/=]++(?=[\x20\t"'+,;]*+(?:[\r\n\\]|\Z))|(?!)))){0,2}+""",
    re.ASCII,
)
#: Text around a candidate that is compressed with it.
SURROUNDINGS = 200
#: Compressed bytes for each character of a candidate, above which it is reported.
NOVELTY = 0.55

#: What code and settings usually say: strings made of this compress well.
IDENTIFIERS = b"""
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000 xxxxxxxx XXXXXXXX 1234567890
access_key secret_key api_key apiKey client_secret client_id clientSecret private_key public_key password username
authorization Authorization Bearer Basic credentials signature session_token refresh_token access_token token_type
get_token set_token validate_token_expiration TokenProvider TokenAuthentication PasswordEncoder SecretManager
YOUR_API_KEY_HERE your-secret-key-here changeme example placeholder REPLACE_ME insert_your_token_here
import from return function class public static void string String const let var def self this null None true false
environment variable config settings application database connection production development localhost
https://www.example.com/path/index.html http://localhost:8080/api/v1/users .amazonaws.com .github.com
created_at updated_at timestamp 2020-01-01T00:00:00Z 2021 2022 2023 2024 2025 Content-Type application/json utf-8
"""

Span = tuple[str, int, int]


@cache
def _compressor():
    import zstandard

    words = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=words, write_content_size=False, write_checksum=False)


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes that text[start:end] adds to its surroundings, for each of its characters."""
    before, after = text[max(0, start - SURROUNDINGS) : start], text[end : end + SURROUNDINGS]
    size = lambda s: len(_compressor().compress(s.encode("utf-8", "surrogatepass")))
    return (size(before + after + text[start:end]) - size(before + after)) / (end - start)


def known_forms(text: str) -> list[Span]:
    """Assigned values of 8 or more characters, access keys of 16 or more and hex strings of 32 or more."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


class _Overlaps:
    """Tells whether any of some spans overlaps another one."""

    def __init__(self, spans: list[Span]):
        pairs = sorted((start, end) for _, start, end in spans)
        self.starts = [start for start, _ in pairs]
        self.furthest = list(accumulate((end for _, end in pairs), max))

    def __call__(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.furthest[before - 1] > start


def novel_strings(text: str, known: list[Span]) -> list[Span]:
    """Strings near sensitive words that hold letters and digits, do not compress and are no known form.

    Where such a string is a line of a wrapped key, all lines of the key are reported.
    Each string and each key is judged once, however many sensitive words are near it.
    """
    words = list(SENSITIVE.finditer(text))
    if not words:
        return []
    strings = [m.span() for m in CANDIDATE.finditer(text)]
    ends = [end for _, end in strings]
    found: dict[Span, None] = {}
    is_known = _Overlaps(known)
    wrapped: list[tuple[int, int]] | None = None
    done, at, keys = set(), 0, set()
    for word in words:
        low, high = max(0, word.start() - REACH), word.end() + REACH
        at = bisect_left(ends, low + SHORTEST, lo=at)
        for i in range(at, len(strings)):
            start, end = strings[i]
            if start + SHORTEST > high:
                break
            # So much of the string must be within reach.
            if i in done or min(end, high) - max(start, low) < SHORTEST:
                continue
            done.add(i)
            string = text[start:end]
            mixed = any(c.isdigit() for c in string) and any(c.isalpha() for c in string)
            if not mixed or ("novel", start, end) in found or novelty(text, start, end) <= NOVELTY:
                continue
            if not is_known(start, end):
                found["novel", start, end] = None
            if wrapped is None:
                wrapped = [m.span() for m in WRAPPED.finditer(text)]
            key = bisect_right(wrapped, (start, len(text))) - 1
            if key >= 0 and end <= wrapped[key][1] and key not in keys:
                keys.add(key)
                for line in LINE.finditer(text, *wrapped[key]):
                    if not is_known(*line.span()):
                        found["novel", *line.span()] = None
    return list(found)


LINE = re.compile(r"[A-Za-z0-9+/_=~-]{2,}", re.ASCII)


def in_text_order(spans: list[Span]) -> str:
    """kind:start:end of all spans by start, then kind, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            text = text.as_py() or ""
            known = known_forms(text)
            n = [sum(s[0] == kind for s in known) for kind in KINDS[:3]]
            digest = hashlib.sha256(in_text_order(known).encode()).hexdigest()
            rows.append((*n, digest, in_text_order(known + novel_strings(text, known))))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        arrays = [pa.array(c, pa.int64()) for c in columns[:3]] + [pa.array(c, pa.string()) for c in columns[3:]]
        yield pa.record_batch(
            [batch.column(0), *arrays], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
        )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each document as spans of code points, ``kind:start:end`` with the end exclusive.

    Columns read: doc_id, text.  A null text is empty and has none.  Repeated rows
    give repeated results; an empty table gives none.
    """
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(_scan, schema)


def without_secrets(texts: pd.Series) -> pd.Series:
    """The texts with each secret replaced by the word [secret]; null stays null."""

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        known = known_forms(text)
        out, at = [], 0
        for _, start, end in sorted(known + novel_strings(text, known), key=lambda s: s[1:]):
            if start >= at:
                out += [text[at:start], "[secret]"]
            at = max(at, end)
        return "".join([*out, text[at:]])

    return texts.map(clean)


def redact(docs: DataFrame) -> DataFrame:
    """Documents with their secrets replaced and n_chars counted anew."""
    return docs.withColumn("text", pandas_udf(without_secrets, "string")("text")).withColumn("n_chars", F.length("text").cast("long"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets of every document."""
    return find_secrets(spark.read.parquet(table_path(data_dir, "documents")))
