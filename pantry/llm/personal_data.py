"""Finds personal data: patterns propose spans, checksums confirm them, and words
nearby adjust the score.

Kinds, in the order in which spans are listed: email, ip, card, phone, iban.
Spans are positions in code points, the end exclusive. Within a kind they are
the leftmost ones that do not overlap; a proposal that fails its check is
dropped and its text is not searched again.

Null text counts as empty and has no spans. All work is done by built-in
expressions on each row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.sources.tables import read_table

_SPANS = "array<struct<start:int,end:int,value:string>>"


def luhn_valid(value: Column) -> Column:
    """Whether the digits in ``value`` pass the Luhn check."""
    digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), "")
    doubled = F.transform(
        F.filter(digits, lambda d: d != ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
        ),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def mod97_valid(value: Column) -> Column:
    """Whether an account number passes the mod-97 check (letters count 10 to 35, blanks nothing)."""
    value = F.translate(value, " ", "")
    moved = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4))
    rest = F.aggregate(
        F.filter(F.split(moved, ""), lambda c: c != ""),
        F.lit(0),
        lambda a, c: F.when(c.between("0", "9"), (a * 10 + F.ascii(c) - 48) % 97).otherwise(
            (a * 100 + F.ascii(c) - 55) % 97
        ),
    )
    return rest == 1


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _ip_valid(value: Column) -> Column:
    return value.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")


#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _printed_iban(length: int, countries: str) -> str:
    """Groups of four and a shorter last one, with or without a blank between them."""
    groups, rest = divmod(length - 4, 4)
    last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}"


# The country's length tells where a number in groups ends and the next word starts.
_IBAN = "|".join([*(_printed_iban(n, c) for n, c in IBAN_LENGTHS.items()), "[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}"])


@dataclass(frozen=True)
class Kind:
    """``mark``: a string that every match holds, looked for first."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    mark: str = ""


# Possessive quantifiers and the look-behinds keep the search linear on long runs
# of letters or digits; they do not change what matches.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True), 0.9, "mail|contact|write|address", "@",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _ip_valid, 0.6, "ip|host|server|address|login", ".",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){15,}+",
        lambda v: (_digits(v) <= 19) & luhn_valid(v), 0.8, "card|visa|credit|payment|pay",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda v: _digits(v).between(8, 15), 0.7, "phone|tel|call|mobile|fax", "+",
    ),
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
        mod97_valid, 0.8, "iban|account|bank|transfer",
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")
#: Code points before a span in which a context word raises its score.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.1


def locate(text: Column, found: Column, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """The valid ones of the matches ``found`` of ``pattern`` in ``text``, with positions.

    Splitting at the pattern gives the text between matches; the lengths of both
    add up to the positions.
    """
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        found,
        lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(acc: Column, piece: Column) -> Column:
        begin = acc["at"] + piece["gap"]
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), piece["match"].alias("value"))
        return F.struct(
            end.alias("at"),
            F.when(
                piece["match"].isNotNull() & valid(piece["match"]),
                F.concat(acc["spans"], F.array(span)),
            )
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    return F.aggregate(pieces, start, step, lambda acc: acc["spans"])


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``personal_data`` to the rows of ``docs``: an array of (kind, start, end,
    value, score), by kind as listed, then by position."""
    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("_body", body)
    for k in KINDS:
        found = F.regexp_extract_all("_body", F.lit(k.pattern), F.lit(0))
        if k.mark:
            found = F.when(F.contains("_body", F.lit(k.mark)), found)
        out = out.withColumn(f"_{k.name}", found)
    listed = []
    for k in KINDS:
        spans = F.when(
            F.size(f"_{k.name}") > 0, locate(F.col("_body"), F.col(f"_{k.name}"), k.pattern, k.valid)
        ).otherwise(F.array().cast(_SPANS))
        listed.append(F.transform(spans, _scoring(k)))
    return out.withColumn("personal_data", F.concat(*listed)).drop(
        "_body", *(f"_{k.name}" for k in KINDS)
    )


def _scoring(kind: Kind) -> Callable[[Column], Column]:
    """Turns a span into one of ``kind`` with its score."""

    def scored(span: Column) -> Column:
        begin = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.lower(F.substr(F.col("_body"), begin + 1, span["start"] - begin))
        near = F.when(before.rlike(rf"\b(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            span["value"].alias("value"),
            (F.lit(kind.score) + near).alias("score"),
        )

    return scored


def list_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, spans, and their scores."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    return found.select(
        "doc_id",
        *(
            F.size(F.array_remove(F.transform(spans, lambda s: s["kind"] == F.lit(k)), False))
            .cast("long")
            .alias(f"n_{k}")
            for k in BASE_KINDS
        ),
        F.sha2(list_spans(F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        list_spans(spans).alias("spans"),
        F.transform(spans, lambda s: s["score"]).alias("scores"),
    )
