"""Personal data in texts: patterns propose, checksums confirm, context decides.

Regular expressions propose spans.  Validators drop what cannot be real: Luhn's
sum for card numbers, the remainder modulo 97 for bank accounts, the range of
address parts and the number of digits.  What passes starts with its kind's score,
and a telling word shortly before it raises that score; weak patterns, such as a
national phone number, count only with such a word.  In a list of numbers the word
before the first one tells of them all.  All of it is column expressions, row by row,
so no data is moved.

The patterns match the longest run from the left without overlap.  Account numbers have
their country's length, and are looked for at every word, as the words around them may
look like parts of them.  The patterns are written
with possessive quantifiers and bounded counts, so a very long text neither
backtracks nor overflows the stack.  A text is searched for a kind only if it has a sign of it:
a shorter pattern, without a look at what stands around it, that every match contains.

Defined results: a null or empty text has no spans.  Positions count code points,
ends are exclusive.  Spans of different kinds, and account numbers, may overlap.  Repeated rows and null
ids are handled like any others, and an empty table gives an empty result.
``find_spans`` keeps ``doc_id`` alone; ``redact`` keeps all columns, whatever their
names, and changes ``text`` (and ``n_chars``, its length, where there is one).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

THRESHOLD = 0.6
CONTEXT_GAIN = 0.3
CONTEXT_CHARS = 40
#: What parts the entries of a list: signs, or one short word between signs.
LIST_GAP = r"^[^\p{L}\p{N}]{1,5}(?:\p{L}{1,5}[^\p{L}\p{N}]{1,5})?$"

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda hit: F.char_length(_digits(hit)).between(low, high)


def luhn(hit: Column) -> Column:
    """Whether the digits of ``hit`` pass Luhn's check."""
    doubled = F.transform(F.split(F.reverse(_digits(hit)), ""),
                          lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def mod_97(hit: Column) -> Column:
    """Whether an account number, its first four signs moved to the end, leaves 1 modulo 97."""
    plain = F.replace(hit, F.lit(" "), F.lit(""))
    signs = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    value = F.transform(signs, lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55))
    return F.aggregate(value, F.lit(0), lambda rest, v: F.when(v > 9, rest * 100 + v).otherwise(rest * 10 + v) % 97) == 1


def _address_parts(hit: Column) -> Column:
    return hit.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$")


@dataclass(frozen=True)
class Kind:
    """What proposes and confirms one kind of personal data, and which words before it tell of it."""

    name: str
    pattern: str
    #: Matches within each match of ``pattern``.
    sign: str
    score: float
    context: str
    valid: Callable[[Column], Column] = lambda hit: F.lit(True)
    #: Signs after which the search goes on, for patterns that take these and have the whole span as group 1.
    step: int | None = None


EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){12,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IBAN = (r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?=((?:" + "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?+[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_COUNTRIES.items())
    + r")(?![A-Za-z0-9])))[A-Z]{2}[0-9]{2}")
LOCAL_PHONE = r"(?<![0-9+(.-])(?<![0-9+] )\(?[0-9]{2,4}\)?[ -][0-9]{3,4}[ -]?[0-9]{4}(?![ -]?[0-9])"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

#: Kinds whose spans always count once they are valid.
SURE = (
    Kind("email", EMAIL, "@", 0.9, r"e-?mail|contact|write"),
    Kind("ip", IP, r"\.[0-9]++\.[0-9]++\.[0-9]", 0.7, r"\bip\b|address|host|server", _address_parts),
    Kind("card", CARD, r"[0-9](?:[ -]?[0-9]){12}", 0.7, r"card|visa|master|credit|payment",
         lambda hit: _digit_count(13, 19)(hit) & luhn(hit)),
    Kind("phone", PHONE, r"\+[0-9]", 0.7, r"phone|call|\btel|mobile|fax", _digit_count(9, 15)),
)
#: Kinds that count from ``THRESHOLD`` on, with their context.
SCORED = (
    Kind("iban", IBAN, r"[A-Z]{2}[0-9]{2}", 0.8, r"iban|account|bank|konto", mod_97, step=4),
    Kind("local_phone", LOCAL_PHONE, r"[0-9]{3}[ -]?[0-9]{4}", 0.3, r"phone|call|\btel|mobile|fax", _digit_count(9, 12)),
    Kind("national_id", NATIONAL_ID, r"[0-9]{3}-[0-9]{2}-[0-9]{4}", 0.3, r"\bssn\b|social security|national id|\bid no"),
)


def _spans(text: Column, kind: Kind) -> Column:
    """Valid spans of one kind: array of (kind, start, end, score)."""
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.step else 0)).alias("hit"))
    none = F.array().cast("array<struct<start:int,end:int,told:boolean,hit:string>>")
    near = F.lit(CONTEXT_CHARS)
    hits = F.transform(F.filter(parts, lambda part: part["hit"].isNotNull()), lambda part: F.struct(
        F.char_length(part["gap"]).alias("skip"), F.right(part["gap"], near).alias("gap"), part["hit"].alias("hit"),
        (F.left(part["hit"], F.lit(kind.step)) if kind.step else part["hit"]).alias("taken")))

    def place(seen: Column, part: Column) -> Column:
        start = seen["at"] + part["skip"]
        before = F.right(F.concat(seen["before"], part["gap"]), near)
        told = F.lower(before).rlike(kind.context) | (seen["told"] & part["gap"].rlike(LIST_GAP))
        span = F.struct(start.alias("start"), (start + F.char_length(part["hit"])).alias("end"), told.alias("told"),
                        part["hit"].alias("hit"))
        return F.struct((start + F.char_length(part["taken"])).alias("at"),
                        F.right(F.concat(before, part["taken"]), near).alias("before"), told.alias("told"),
                        F.concat(seen["spans"], F.array(span)).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.lit(False).alias("told"), none.alias("spans"))
    placed = F.aggregate(hits, first, place, lambda seen: seen["spans"])
    scored = F.transform(F.filter(placed, lambda span: kind.valid(span["hit"])), lambda span: F.struct(
        F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
        F.when(span["told"], F.least(F.lit(1.0), F.lit(kind.score + CONTEXT_GAIN)))
        .otherwise(F.lit(kind.score)).alias("score")))
    found = scored if kind in SURE else F.filter(scored, lambda span: span["score"] >= THRESHOLD)
    return F.when(text.rlike(kind.sign), found).otherwise(F.array().cast(SPANS))


def personal_spans(text: Column, kinds: tuple[Kind, ...] = SURE + SCORED) -> Column:
    """Array of (kind, start, end, score), in the order of ``kinds``, then by start."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*(_spans(text, kind) for kind in kinds))


def find_spans(docs: DataFrame) -> DataFrame:
    """doc_id, and ``sure`` and ``scored`` spans of every row."""
    return docs.select("doc_id", personal_spans(F.col("text"), SURE).alias("sure"),
                       personal_spans(F.col("text"), SCORED).alias("scored"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each stretch that spans cover replaced by the first one's kind in brackets."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        part = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit("["), span["kind"], F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["parts"], F.array(part))).otherwise(done["parts"]).alias("parts"))

    whole = F.aggregate(ordered, start, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by the names of its kinds."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), personal_spans(F.col("text")).alias("spans"))
    rows = rows.select("row", redacted(F.col("row.text"), F.col("spans")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return rows.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(name: str) -> Column:
        return F.size(F.filter("sure", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    found = find_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", *(count(kind.name) for kind in SURE), F.sha2(joined(F.col("sure")), 256).alias("base_sha256"),
                        joined(F.concat("sure", "scored")).alias("spans"))
