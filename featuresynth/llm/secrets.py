"""Secret scan: fixed key formats, and strings that stay incompressible in a sensitive context."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGNED = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                      r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")

# Words that make their surroundings sensitive.
SENSITIVE = re.compile(r"(?ai:passw|secret|token|api.?key|credential|private|bearer|auth|signature)")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

# Identifiers that are common in code and configuration: what compresses against them is no secret.
IDENTIFIERS = (
    "abstract access account address algorithm application argument array async attribute "
    "authorization await base64 boolean buffer callback certificate character client collection "
    "column command component config connection constructor container content context controller "
    "credentials database default definition dependency description directory document element "
    "encoding endpoint environment exception execute expression factory filename function global "
    "handler header identifier implementation import index initialize input instance integer "
    "interface iterator javascript length library listener localhost manager message metadata "
    "method module namespace network number object operation option output package parameter "
    "parent password pattern permission pointer position private process production property "
    "protected protocol provider public python query reference register repository request "
    "resource response result return schema secret sequence server service session signature "
    "source standard static status stream string structure subscription synchronized system "
    "template test thread timeout timestamp token transaction transport undefined unicode update "
    "username utility validation value variable version visible warning widget window "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ")

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,novelty:double>>"


class Novelty:
    """Marginal compressed size of a string after its surroundings and the identifiers."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        primed = zstandard.ZstdCompressionDict(identifiers.encode(),
                                               dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compress = zstandard.ZstdCompressor(level=9, dict_data=primed, write_checksum=False,
                                                  write_content_size=False).compress

    def __call__(self, around: str, value: str) -> float:
        """Compressed bytes that ``value`` adds, per byte of it."""
        known, added = around.encode(), value.encode()
        return (len(self._compress(known + added)) - len(self._compress(known))) / len(added)


def find_secrets(text: str | None, novelty: Novelty, min_novelty: float = 0.6,
                 reach: int = 200, near: int = 40) -> list[dict]:
    """Spans of secrets in code points, by start and kind.

    ``assign``, ``access`` and ``hex`` follow fixed formats and are always reported. ``novel`` is
    any other run of 16 or more key characters, with letters and digits, that stands at most
    ``near`` characters after a sensitive word and adds ``min_novelty`` compressed bytes per byte
    or more to the ``reach`` characters on either side. NULL and empty texts have no spans.
    """
    if not text:
        return []
    found = []
    folded = text.lower()
    if any(word in folded for word in ASSIGN_WORDS):
        found += [(m.start(), 0, "assign", m.end()) for m in ASSIGNED.finditer(text)
                  if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, "access", m.end()) for m in ACCESS_KEY.finditer(text)
                  if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text)]

    def score(start: int, end: int) -> float:
        return novelty(text[max(0, start - reach):start] + text[end:end + reach], text[start:end])

    spans = [(start, order, kind, end, score(start, end)) for start, order, kind, end in found]
    if SENSITIVE.search(text):
        starts, ends = (sorted(x[i] for x in found) for i in (0, 3))
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            # It meets a fixed span if more of them start before its end than end before its start.
            known = bisect_left(starts, end) > bisect_right(ends, start)
            mixed = any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0])
            if mixed and not known and SENSITIVE.search(text, max(0, start - near), start):
                if (new := score(start, end)) >= min_novelty:
                    spans.append((start, 3, "novel", end, new))
    return [{"kind": kind, "start": start, "end": end, "novelty": round(new, 4)}
            for start, _, kind, end, new in sorted(spans)]


def secret_spans(text: Column, **options) -> Column:
    """Column of the secret spans of a text, see ``find_secrets``."""
    def run(texts: pa.Array) -> pa.Array:
        novelty = Novelty()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("novelty", pa.float64())]))
        return pa.array([find_secrets(t.as_py(), novelty, **options) for t in texts], kind)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, SPAN_TYPE)(text)
