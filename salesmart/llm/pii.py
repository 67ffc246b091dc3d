"""Personal data: patterns propose spans, checksums confirm them, context adjusts the score.

Everything is a column expression over one document's text, so documents
need no shuffle. A pattern runs only on texts that hold a character it
needs, and its repeats are possessive, so its time is linear in the text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import let

#: Least score of a reported span.
LEAST_SCORE = 0.5
#: Characters on either side of a span in which context words count, and what one adds to the score.
NEARBY, CONTEXT_SCORE = 40, 0.3
#: Matches that are placed together.
BLOCK = 100


class Kind(NamedTuple):
    name: str
    needs: str  # every match holds a match of this cheaper pattern
    pattern: str
    score: float  # of a confirmed match without context
    context: str  # words that make the kind likelier, in lower case


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """True if a string of digits passes the Luhn check of payment cards."""

    def total(backwards: Column) -> Column:
        doubled = F.transform(F.split(backwards, ""), lambda d, i: d.cast("int") * (1 + i % 2))
        return F.aggregate(doubled, F.lit(0), lambda n, d: n + F.when(d > 9, d - 9).otherwise(d))

    return let(F.reverse(digits), total) % 10 == 0


def mod97(iban: Column) -> Column:
    """True if an account number passes the ISO 7064 check: 1 modulo 97, with letters as 10 to 35."""
    moved = F.regexp_replace(F.regexp_replace(iban, " ", ""), "^(.{4})(.*)$", "$2$1")

    def add(rest: Column, c: Column) -> Column:
        return F.when(c >= 65, (rest * 100 + c - 55) % 97).otherwise((rest * 10 + c - 48) % 97)

    return F.aggregate(F.transform(F.split(moved, ""), F.ascii), F.lit(0), add) == 1


#: Characters of an account number by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers as long as their country's are, so a word that follows stays out; else of any length."""
    known = [f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (f" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") for n, codes in IBAN_LENGTHS.items()]
    other = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return f"(?<![A-Za-z0-9])(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


#: In the order in which spans of equal start are listed. The first four need no context.
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|host|server|address"),
    Kind("card", r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++", 0.7, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, "phone|call|tel|mobil"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", _iban_pattern(), 0.7, "iban|account|bank|konto"),
    Kind("ssn", "[0-9]-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"\bssn\b|social security"),
)


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":  # compared as text first: a part may have any number of digits
        return F.forall(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return let(_digits(match), lambda digits: F.when(F.length(digits).between(14, 19), luhn(digits)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return mod97(match) if kind == "iban" else F.lit(True)


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """Confirmed matches of one kind as (start, order, end, kind, score), from the matches and the text between them."""
    none = F.array().cast("array<struct<start:int,end:int,hit:string,near:string>>")

    def placed(found: Column) -> Column:
        """Matches in blocks, each placed from its block's start, then from the text's: a list grown match by match is copied each time."""
        hits, between = found["hits"], found["between"]

        def place(acc: Column, i: Column) -> Column:
            start = acc["at"] + F.length(between[i])
            end = start + F.length(hits[i])
            near = F.lower(F.concat_ws(" ", F.substring(between[i], -NEARBY, NEARBY), F.substring(between[i + 1], 1, NEARBY)))
            span = F.struct(start.alias("start"), end.alias("end"), hits[i].alias("hit"), near.alias("near"))
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        def block(number: Column) -> Column:
            own = F.sequence(number * BLOCK, F.least(number * BLOCK + BLOCK, F.size(hits)) - 1)
            return F.aggregate(own, F.struct(F.lit(0).alias("at"), none.alias("spans")), place)

        def joined(blocks: Column) -> Column:
            before = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
            starts = F.aggregate(blocks, before, lambda acc, b: F.struct((acc["at"] + b["at"]).alias("at"), F.concat(acc["starts"], F.array(acc["at"])).alias("starts")))["starts"]

            def moved(span: Column, by: Column) -> Column:
                return F.struct((span["start"] + by).alias("start"), (span["end"] + by).alias("end"), span["hit"].alias("hit"), span["near"].alias("near"))

            return let(starts, lambda s: F.flatten(F.transform(blocks, lambda b, i: F.transform(b["spans"], lambda span: moved(span, s[i])))))

        return F.when(F.size(hits) > 0, let(F.transform(F.sequence(F.lit(0), F.floor((F.size(hits) - 1) / BLOCK).cast("int")), block), joined)).otherwise(none)

    found = F.struct(F.regexp_extract_all(text, F.lit(kind.pattern), 0).alias("hits"), F.split(text, kind.pattern, -1).alias("between"))
    scored = F.transform(
        F.filter(let(found, placed), lambda s: _confirmed(kind.name, s["hit"])),
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind.name).alias("kind"),
            F.least(F.lit(1.0), kind.score + F.when(s["near"].rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)).alias("score"),
        ),
    )
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")
    return F.when(text.rlike(kind.needs), F.filter(scored, lambda s: s["score"] >= LEAST_SCORE)).otherwise(empty)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, its id and ``found``: spans of personal data by start, then kind.

    A span has ``start`` and ``end`` (in code points, end exclusive),
    ``kind``, ``order`` (the kind's place in ``KINDS``) and ``score``. Spans
    of different kinds may overlap. A null or empty text has none; other
    columns are ignored. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.array_sort(F.concat(*(_spans(text, i, k) for i, k in enumerate(KINDS))))
    return docs.select(F.col(id_col), found.alias("found"))
