"""Personal data in texts: patterns propose spans, checksums confirm them, and words nearby adjust their score.

Everything is an expression over one row, so texts are read once and nothing is shuffled. The patterns use possessive
quantifiers and start only where a run of their characters starts (or where the last match ended), so that a very
long run of digits or letters costs time in proportion to its length and no stack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "[A-Za-z0-9._%+-]"
_PART = "(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]))"
REACH = 40  # characters before a span in which context words, or a span of its kind that has context, count
REPORTED = 0.5  # lowest score at which a kind without a fixed rule is reported

#: The length of an international account number by its country code, for all countries that issue them.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, codes in ACCOUNT_LENGTHS.items())


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """14 to 19 digits that pass the Luhn checksum."""
    digits = _digits(match)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def mod_97(match: Column) -> Column:
    """The checksum of international account numbers: letters count as 10 to 35, and the rest by 97 must be 1."""
    own = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(own, 5, 99), F.substring(own, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        digit = F.ascii(c) - 48
        return F.when(digit < 10, (rest * 10 + digit) % 97).otherwise((rest * 100 + digit - 7) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c))) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``fixed`` kinds are reported whenever their check holds.

    With ``head``, the pattern takes only that many characters and looks ahead at the whole match, its first group. So
    a match that fails its check doesn't hide one that begins inside it.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    context: str
    fixed: bool = True
    needs: str = ""
    head: int = 0


KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.8, "mail|contact|write", needs="@"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), 0.6, "ip|address|host|server", needs="."),
    Kind("card", r"[0-9](?:[ -]?[0-9]){13,}+", luhn, 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(10, 15), 0.6, "phone|call|tel|mobile|fax", needs="+"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({_ACCOUNT})(?![A-Za-z0-9])).{{4}}", mod_97, 0.8, "iban|account|bank", fixed=False, head=4),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: F.lit(True), 0.3, "ssn|social|security", fixed=False, needs="-"),
)
_SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint,score:double>"


def _spans(kind: Kind, rank: int) -> Column:
    """The confirmed spans of a kind, from its matches and the texts between them."""
    both = F.arrays_zip(F.col(f"_{kind.name}").alias("match"), F.slice(f"_{kind.name}_between", 1, F.size(f"_{kind.name}")).alias("gap"))

    def walk(at: Column, x: Column) -> Column:
        match, gap = x["match"], x["gap"]
        start = at["at"] + F.length(gap)
        end = start + F.length(match)
        taken = F.left(match, F.lit(kind.head)) if kind.head else match
        last = F.try_element_at(at["spans"], F.lit(-1))
        before = F.right(F.concat(at["before"], gap), F.lit(REACH))
        listed = (last["score"] > kind.score) & (start - last["end"] <= REACH)
        near = F.lower(before).rlike(kind.context) | F.coalesce(listed, F.lit(False))
        score = F.when(near, F.lit(min(1.0, kind.score + 0.2))).otherwise(F.lit(kind.score))
        holds = kind.check(match) if kind.fixed else kind.check(match) & (score >= REPORTED)
        if kind.head:
            holds &= F.coalesce(start >= last["end"], F.lit(True))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), end.alias("end"), score.alias("score")).cast(_SPAN)
        spans = F.when(holds, F.concat(at["spans"], F.array(span))).otherwise(at["spans"])
        seen = F.right(F.concat(before, taken), F.lit(REACH))
        return F.struct((start + F.length(taken)).cast("bigint").alias("at"), seen.alias("before"), spans.alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("before"), none.alias("spans"))
    return F.when(F.size(f"_{kind.name}") > 0, F.aggregate(both, start, walk, lambda at: at["spans"])).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row (doc_id, found) per row of ``docs`` (doc_id, text).

    found lists spans (start, rank, kind, end, score) by start and then by kind, in code points with exclusive ends.
    E-mail and IP addresses, card numbers and phone numbers are reported whenever they match and pass their check,
    whatever their score; account numbers and social security numbers if their score is high enough, too. Null and
    empty texts hold none. Ids may be null or repeat. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("_text"))
    nothing = F.array().cast("array<string>")
    for kind in KINDS:
        matches = F.regexp_extract_all("_text", F.lit(kind.pattern), F.lit(1 if kind.head else 0))
        rows = rows.withColumn(f"_{kind.name}", F.when(F.contains("_text", F.lit(kind.needs)), matches).otherwise(nothing))
    for kind in KINDS:
        between = F.when(F.size(f"_{kind.name}") > 0, F.split("_text", kind.pattern, -1))
        rows = rows.withColumn(f"_{kind.name}_between", between)
    return rows.select("doc_id", F.array_sort(F.concat(*[_spans(k, i) for i, k in enumerate(KINDS)])).alias("found"))
