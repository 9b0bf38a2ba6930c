"""Secrets in texts: known patterns, and strings that a primed compressor finds new.

A random key is a string that zstandard can't shorten, even when it is primed with common identifiers and has just
read the text around the string. So a candidate's novelty is the number of bytes that it adds to the compressed size
of its surroundings, per character; its own repeats there don't count. Candidates next to words such as "key" or
"credential" whose novelty is high are reported besides the strings that match a known pattern. Strings with only marks
and white space between them, such as the lines of a private key, share the words next to any of them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN, ACCESS, HEX, NOVEL = KINDS = ("assign", "access", "hex", "novel")
_KEYWORD = "password|passwd|secret|token|api_?key"
_ASSIGN = re.compile(rf"""({_KEYWORD})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")  # a longest run of 16 or more

#: Words that make a nearby string suspicious.
SENSITIVE = ("password", "passwd", "secret", "token", "key", "auth", "credential", "bearer", "private", "login", "sign")
_CONTEXT = re.compile("|".join(SENSITIVE), re.IGNORECASE | re.ASCII)
SHORTEST = 16
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{SHORTEST - 2},}}={{0,2}}")
_LAST_LINE = re.compile(r"(?:\s|\\[nr])+([A-Za-z0-9+/]+={0,2})(?:\s|\\[nr])*-----END")  # of a key, however short
REACH = 48  # characters between a sensitive word and a candidate on either side of it, at most
AROUND = 256  # characters of surrounding text on either side that prime the compressor
NOVELTY = 0.7  # compressed bytes per character; random base64 needs 0.75, words and identifiers far fewer
BESIDE = 0.5  # enough in a row of strings where another one is new: single lines of a key vary around 0.75

#: Identifiers and words that are common in code and settings. They prime the compressor, so they never count as new.
IDENTIFIERS = """
access account address admin algorithm api application args array async attribute auth authorization backend base64
boolean bucket buffer build bytes cache callback certificate character class client cloud cluster code collection column
command comment commit component config configuration connection constant container content context controller cookie
count create credential current customer data database date debug default definition delete description destination
dictionary directory document domain element email enable encoding encrypted endpoint engine environment error event
example exception execute export expression false field file filter flag float folder format function generate get
global group handler hash header hidden history host html http https identifier image import include index info input
insert install instance int integer interface internal item iterator json key label language layout length level library
license limit line link list load local location lock log login main manager map master match message metadata method
mode model module name namespace network node none null number object option order output override package page parameter
parent parse password path pattern payload permission pipeline platform plugin pointer policy pool port position prefix
primary print private process profile project property protocol provider proxy public query queue random range read
record reference region register release remote remove replace repository request require reset resource response result
return role root route row runtime sample schema scope script search secret section security select self sequence server
service session set setting signature size source stack start state static status storage stream string struct style
subscription suffix sync system table tag target task template temp test text thread time timeout timestamp title token
trace transaction true type uint undefined unique update upload url user username util valid validate value variable
vector version view virtual void window worker workspace write xml yaml
"""


class Compressor:
    """Measures how many bytes a string adds to the compressed size of the text before it."""

    def __init__(self) -> None:
        primer = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.zstd = zstandard.ZstdCompressor(level=3, dict_data=primer, write_content_size=False, write_checksum=False)

    def novelty(self, text: str, start: int, end: int) -> float:
        own = text[start:end].rstrip("=")
        reach, blank = AROUND + len(own), " " * len(own)  # so that repeats at the edge are whole
        before = text[max(0, start - reach) : start].replace(own, blank)[-AROUND:]
        around = (before + " " + text[end : end + reach].replace(own, blank)[:AROUND]).encode()
        both = self.zstd.compress(around + text[start:end].encode())
        return (len(both) - len(self.zstd.compress(around))) / (end - start)


def _new_strings(text: str, taken: list[tuple[int, int]], compressor: Compressor) -> list[tuple[str, int, int, float]]:
    """The new strings near sensitive words, apart from the ``taken`` places."""
    strings = [m.span() for m in _CANDIDATE.finditer(text) if m.end() - m.start() >= SHORTEST]
    firsts, taken_from, taken_to = [s[0] for s in strings], [t[0] for t in taken], list(accumulate((t[1] for t in taken), max))

    def novelty(start: int, end: int) -> float:
        """0 for a string that is short, without letters or digits, or taken."""
        string, before = text[start:end], bisect_left(taken_from, end)
        if len(string) < SHORTEST or not (re.search("[0-9]", string) and re.search("[A-Za-z]", string)) or (before and taken_to[before - 1] > start):
            return 0.0
        return compressor.novelty(text, start, end)

    # Words in identifiers count for their neighbours; letters in a random string that happen to spell one don't.
    inside, words, known = defaultdict(list), [], {}
    for word in _CONTEXT.finditer(text):
        at = bisect_right(firsts, word.start()) - 1
        if at >= 0 and word.start() < strings[at][1]:
            inside[at].append(word.end())
            if at not in known:
                known[at] = novelty(*strings[at]) < NOVELTY
            if not known[at]:
                continue
        words.append(word.span())
    ends = [w[1] for w in words]

    spans, first = [], 0
    while first < len(strings):
        last = first
        while last + 1 < len(strings) and strings[last + 1][0] - strings[last][1] <= REACH and not re.search("[A-Za-z0-9]", text[strings[last][1] : strings[last + 1][0]]):
            last += 1
        word = bisect_left(ends, strings[first][0] - REACH)
        near = word < len(words) and words[word][0] <= strings[last][1] + REACH
        row = []
        for at in range(first, last + 1):
            (start, end), own = strings[at], inside.get(at, [])
            if near or own:  # whole, or what follows the words in it
                places = dict.fromkeys((start, *own[:1], *own[-1:]))
                measured = [(novelty(place, end), place) for place in places]
                row.append((*next((m for m in measured if m[0] >= NOVELTY), measured[0]), end))
        upto, enough = 0, BESIDE if near and any(r[0] >= NOVELTY for r in row) else NOVELTY
        for found, start, end in row:
            if found >= enough and start >= upto:
                spans.append((NOVEL, start, end, found))
                if rest := _LAST_LINE.match(text, end):
                    upto = rest.end()
                    spans.append((NOVEL, *rest.span(1), compressor.novelty(text, *rest.span(1))))
        first = last + 1
    return spans


def secret_spans(text: str, compressor: Compressor) -> list[tuple[str, int, int, float]]:
    """The secrets of a text as (kind, start, end, novelty), by start and then by kind. Ends are exclusive."""
    lower = text.lower()  # only to skip texts without keywords: it may change lengths
    spans = []
    if any(word in lower for word in _KEYWORD.replace("_?", "").split("|")) or "api_key" in lower:
        spans += [(ASSIGN, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(ACCESS, *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(HEX, *m.span()) for m in _HEX.finditer(text)]
    spans = [(*s, compressor.novelty(text, *s[1:])) for s in spans]
    if any(word in lower for word in SENSITIVE):
        spans += _new_strings(text, sorted(s[1:3] for s in spans), compressor)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row (doc_id, secrets) per row of ``docs`` (doc_id, text): kind, start, end and novelty of each secret.

    Places count code points. Null and empty texts have no secrets; ids may be null or repeat. An empty table gives an
    empty result. Every text is read whole, in one pass without a shuffle.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("novelty", pa.float64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = Compressor()
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "novelty"), s)) for s in secret_spans(t.as_py() or "", compressor)] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "secrets"])

    schema = f"doc_id {kind}, secrets array<struct<kind:string,start:bigint,end:bigint,novelty:double>>"
    return docs.select("doc_id", "text").mapInArrow(work, schema)


def joined_spans(spans: Column) -> Column:
    """An array of spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
