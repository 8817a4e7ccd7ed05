"""Personal data in text: patterns propose, checksums confirm, nearby words score.

Kinds: ``email``, ``ip``, ``card`` (Luhn), ``phone``, ``iban`` (mod 97) and
``ssn``. The first four are reported wherever the pattern and its check hold;
``iban`` must pass its checksum, and ``ssn``, which has none, needs a telling
word close by. Everything is column expressions; texts are searched whole.

Null and empty texts have no findings. Patterns do not look back over a run of
characters again and again, so a long text without any white space takes no
longer than another of its length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import running_total

FINDINGS = "array<struct<kind:string,start:int,end:int,score:double>>"
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    score: float  # without a telling word nearby
    context: str  # telling words
    least: float = 0.0  # findings below this score are not reported


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
IP_VALUE = rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$"

# Characters in an IBAN, by country. What follows an IBAN may look like more of it, so each is matched at its own length.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    def rest(length: int) -> str:
        fours, more = divmod(length - 4, 4)
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{fours}}}" + (rf"\x20?[A-Z0-9]{{{more}}}" if more else "")

    countries = "|".join(f"(?:{names.replace(' ', '|')})[0-9]{{2}}{rest(length)}" for length, names in IBAN_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{countries})(?![A-Za-z0-9])"


BASE_KINDS = (
    # a local part starts where its run of characters starts, or right after the last address
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.7, "mail|contact|write"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.5, r"\bip\b|address|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.6, "card|visa|payment|credit|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|call|tel|mobile|fax"),
)
MORE_KINDS = (
    Kind("iban", _iban_pattern(), 0.7, "iban|account|konto|cuenta|compte", 0.5),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", 0.3, r"\bssn\b|social security", 0.5),
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """Remainder of an IBAN: first four characters last, letters as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    symbols = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
    worth = lambda c: F.when(c < "A", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: F.pmod(rest * F.when(c < "A", 10).otherwise(100) + worth(c), F.lit(97)).cast("int")
    return F.aggregate(F.filter(symbols, lambda c: c != ""), F.lit(0), step)


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(IP_VALUE)
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return _mod_97(value) == 1
    return F.lit(True)


def _gaps(text: Column, kind: Kind, matches: Column) -> Column:
    """Length and edges of the stretches before, between and after the matches."""
    gap = lambda g: F.struct(F.length(g).alias("size"), F.left(g, F.lit(CONTEXT_CHARS)).alias("head"), F.right(g, F.lit(CONTEXT_CHARS)).alias("tail"))
    return F.when(F.size(matches) > 0, F.transform(F.split(text, kind.pattern, -1), gap))


def _findings(kind: Kind, matches: Column, gaps: Column) -> Column:
    """Confirmed matches as (kind, start, end, score)."""

    def finding(x: Column) -> Column:
        near = F.lower(F.concat_ws(" ", x["gap"]["tail"], x["next"]["head"]))
        score = F.when(near.rlike(kind.context), kind.score + CONTEXT_SCORE).otherwise(kind.score)
        return F.struct(F.lit(kind.name).alias("kind"), (x["end"] - F.length(x["value"])).alias("start"), x["end"].alias("end"), score.alias("score"))

    n = F.size(matches)
    before = F.slice(gaps, F.lit(1), n)
    ends = running_total(F.zip_with(before, matches, lambda gap, value: gap["size"] + F.length(value)))
    zipped = F.arrays_zip(matches.alias("value"), before.alias("gap"), F.slice(gaps, F.lit(2), n).alias("next"), ends.alias("end"))
    found = F.transform(F.filter(zipped, lambda x: _confirmed(kind.name, x["value"])), finding)
    return F.when(n > 0, F.filter(found, lambda f: f["score"] >= kind.least)).otherwise(F.array().cast(FINDINGS))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS) -> DataFrame:
    """``key``, ``findings``: array of (kind, start, end, score) of every document, by kind and start.

    Offsets count characters from 0; the end is the character after the last.
    """
    docs = docs.select(F.col(key), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    docs = docs.select("*", *(F.regexp_extract_all("_text", F.lit(k.pattern), F.lit(0)).alias(f"_{k.name}") for k in kinds))
    docs = docs.select("*", *(_gaps(F.col("_text"), k, F.col(f"_{k.name}")).alias(f"_{k.name}_gaps") for k in kinds))
    return docs.select(key, F.concat(*(_findings(k, F.col(f"_{k.name}"), F.col(f"_{k.name}_gaps")) for k in kinds)).alias("findings"))


def span_list(findings: Column, kinds: tuple[Kind, ...]) -> Column:
    """Findings of some kinds as text: ``kind:start:end``, joined by commas."""
    some = F.filter(findings, lambda f: f["kind"].isin([k.name for k in kinds]))
    return F.array_join(F.transform(some, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def scores(findings: Column) -> Column:
    """How sure each finding is, 0 to 1, in the order of the findings."""
    return F.transform(findings, lambda f: f["score"])


def count_of(findings: Column, kind: str) -> Column:
    return F.size(F.filter(findings, lambda f: f["kind"] == kind)).cast("long")
