"""Secrets in texts: fixed patterns, and strings that compression finds novel.

Every candidate is measured by what it adds to the compressed size of its
surroundings: zstandard is primed with common identifiers and the text
around the candidate, so words, names and paths that follow the local style
cost few bytes, while keys and passwords cost nearly all of theirs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Patterns that count on their own, with the least characters of the group that holds the secret.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
_ASSIGNED = re.compile(r"passw|secret|token|api_?key")

#: Words that make long strings near them candidates.
_SENSITIVE_WORDS = "credential|bearer|authorization|passphrase|private[_ ]key|client[_ ]id|signature|pwd|password|passwd|secret|token|api[_ -]?key"
_SENSITIVE_WORD = re.compile(_SENSITIVE_WORDS)
_SENSITIVE = re.compile(_SENSITIVE_WORDS, re.I | re.A)
#: The next long string, and what may lie before it.
_STRING = re.compile(r"[^\n]{0,24}?[\s\"'=:]([A-Za-z0-9+/_.=-]{16,})", re.A)
_PART = re.compile(r"[A-Za-z0-9+/_.-]{16,}=*")

#: Names as they stand in code and configuration.
IDENTIFIERS = """
authorization authentication credentials configuration environment application connection database username password
access_token refresh_token client_id client_secret private_key public_key api_key signature certificate bearer basic
localhost example https http www com org net json xml html text content type length header request response session
default value string number object array function return import class static public private void null true false none
""".encode()

#: Characters on either side that prime the compressor.
AROUND = 400
#: Least share of a candidate's characters that it must add in compressed bytes.
NOVEL = 0.6
LEVEL = 3


def novelty(candidate: str, around: str) -> float:
    """Compressed bytes that ``candidate`` adds to ``around``, for each of its characters."""
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    codec = zstandard.ZstdCompressor(level=LEVEL, dict_data=primed, write_content_size=False)
    return (len(codec.compress(candidate.encode())) - len(codec.compress(b""))) / max(1, len(candidate))


def _novelty_at(text: str, start: int, end: int) -> float:
    """Novelty of a string amid its surroundings, where its own copies count as absent, also those that the surroundings cut through."""
    string, size = text[start:end], end - start
    lo, hi = max(0, start - AROUND), end + AROUND
    if (cut := text.find(string, max(0, lo - size + 1), min(start, lo + size - 1))) >= 0:
        lo = cut + size
    if (cut := text.find(string, max(end, hi - size + 1), hi + size - 1)) >= 0:
        hi = cut
    return novelty(string, text[lo:start].replace(string, " ") + text[end:hi].replace(string, " "))


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the long strings in reach of a sensitive word or of the string before, each followed by its long parts between equals signs."""
    done = 0
    for word in _SENSITIVE.finditer(text):
        if word.end() <= done:
            continue
        done = word.end()
        while near := _STRING.match(text, done):
            done = near.end()
            yield near.span(1)
            if "=" in near[1]:
                yield from (part.span() for part in _PART.finditer(text, *near.span(1)))


def find_secrets(text: str) -> list[tuple[int, int, str, float]]:
    """Spans (start, end, kind, novelty) of one text, by start and then kind as listed in ``KINDS``, novel ones last."""
    found = []
    lower = text.lower()
    for order, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        if kind != "assign" or _ASSIGNED.search(lower):
            found += [(m.start(), order, m.end(), kind, m.span(group)) for m in pattern.finditer(text) if len(m[group]) >= least]
    spans = [(start, order, end, kind, _novelty_at(text, *secret)) for start, order, end, kind, secret in found]
    if _SENSITIVE_WORD.search(lower):
        taken = bytearray(len(text))
        for start, _, end, _, _ in spans:
            taken[start:end] = b"\1" * (end - start)
        for start, end in _candidates(text):
            if taken.find(1, start, end) < 0 and (share := _novelty_at(text, start, end)) >= NOVEL:
                taken[start:end] = b"\1" * (end - start)
                spans.append((start, len(KINDS), end, "novel", share))
    return [(start, end, kind, share) for start, _, end, kind, share in sorted(spans)]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id and ``found``: spans of secrets with ``start``, ``end`` (code points, end exclusive), ``kind`` and ``novelty``.

    A null or empty text has none; other columns are ignored. An empty table gives an empty result.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("novelty", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("start", "end", "kind", "novelty"), s)) for s in find_secrets(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], [id_col, "found"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(scan, f"`{id_col}` {kind}, found array<struct<start:int,end:int,kind:string,novelty:double>>")
