"""Finding and masking personal data with DataFrame functions alone.

Regular expressions propose spans, checks of their digits confirm them (Luhn for
payment cards, the remainder by 97 for bank accounts), and words shortly before or
after a span raise its score. A kind whose form alone proves little needs such a word.

Repeated groups of any length are possessive, so very long runs can't exhaust the stack.
What follows such a group never begins with a character that the group could give back.
An account number has the length its country fixes, so it ends before the next word.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import plain

SPAN = "struct<kind:string,start:int,end:int,score:double>"
_FOUND = "struct<at:int,hits:array<struct<start:int,end:int,hit:string>>>"
#: How many code points before and after a span are searched for context words.
CONTEXT = 40
ACCEPTED = 0.5

#: Countries by the length of their account numbers, with those that use the format unregistered.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Matches the first four characters of an account number; the whole number is group 1.

    What only looks like the start of a number can so not hide a number that begins within its length.
    """
    forms = (
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, countries in ACCOUNT_LENGTHS.items()
    )
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?=((?:{'|'.join(forms)})(?![A-Za-z0-9])))[A-Z]{{2}}[0-9]{{2}}"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(hit: Column) -> Column:
    digits = _digits(hit)

    def weigh(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda sum_, i: sum_ + weigh(i))
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def _byte_parts(hit: Column) -> Column:
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return hit.rlike(rf"^{part}(\.{part}){{3}}$")


def _account(hit: Column) -> Column:
    """Whether the remainder by 97 is 1, with the first four characters last and letters as 10 to 35."""
    plain_hit = F.regexp_replace(hit, " ", "")
    turned = F.concat(F.substring(plain_hit, 5, 40), F.substring(plain_hit, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        value = F.when(char.between("0", "9"), F.ascii(char) - 48).otherwise(F.ascii(char) - 55)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c))) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: where it may be, what confirms it and how much that counts."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    words: str
    #: A character without which the pattern can't match, to skip most texts cheaply.
    needs: str = ""
    #: The group of the pattern that holds the span, which starts where the match does.
    group: int = 0
    #: The length of every match, if the span goes on after it.
    matched: int | None = None


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++",
         lambda hit: F.lit(True), 0.8, "e-?mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _byte_parts, 0.6, r"\bip\b|address|host|server", "."),
    Kind("card", r"[0-9]([\x20-]?[0-9])++", _luhn, 0.7, "card|visa|credit|payment|carte|karte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: F.length(_digits(hit)).between(9, 15), 0.6,
         r"phone|\btel\b|call|mobile|fax|telefon|tél", "+"),
    Kind("account", _account_pattern(), _account, 0.8, "iban|account|konto|compte|cuenta", group=1, matched=4),
    Kind("local_phone", r"(?=[(0-9])(?<![0-9.+-])(?<!\+[0-9]{1,3}\x20?)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9])", lambda hit: F.lit(True), 0.3,
         r"phone|\btel\b|call|mobile|fax|telefon|tél"),
)


def _spans(text: Column, kind: Kind) -> Column:
    """All confirmed spans of a kind. What lies between the matches gives their places.

    Only confirmed matches are kept while counting, so a text full of other numbers costs no more than its length.
    """
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    between = F.slice(F.split(text, kind.pattern, -1), 1, F.size(hits))
    pairs = F.zip_with(between, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def add(found: Column, pair: Column) -> Column:
        start = found["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["hit"])
        hit = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("hit"))
        hits = F.when(kind.confirmed(pair["hit"]), F.array_append(found["hits"], hit)).otherwise(found["hits"])
        return F.struct((start + kind.matched if kind.matched else end).alias("at"), hits.alias("hits")).cast(_FOUND)

    none = F.struct(F.lit(0).alias("at"), F.array().alias("hits")).cast(_FOUND)
    placed = F.aggregate(pairs, none, add, lambda found: found["hits"])

    def scored(x: Column) -> Column:
        first = F.greatest(x["start"] - CONTEXT, F.lit(0))
        around = F.substring(text, first + 1, x["start"] - first), F.substring(text, x["end"] + 1, F.lit(CONTEXT))
        near = F.when(F.concat_ws("\n", *around).rlike(f"(?i){kind.words}"), 0.2).otherwise(0.0)
        return F.struct(F.lit(kind.name), x["start"], x["end"], F.lit(kind.score) + near).cast(SPAN)

    spans = F.filter(F.transform(placed, scored), lambda x: x["score"] >= ACCEPTED)
    empty = F.array().cast(f"array<{SPAN}>")
    possible = F.size(hits) > 0
    return F.when(F.contains(text, F.lit(kind.needs)) & possible if kind.needs else possible, spans).otherwise(empty)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text, with the input row as ``document``.

    Returns ``doc_id``, ``spans`` and ``document``. A span has its kind, start and end (code
    points, end exclusive) and score; spans are ordered by kind as in ``KINDS``, then by
    start, and those of different kinds may overlap. A null or empty text has none.
    Repeated rows come out as often as they come in.
    """
    rows = plain(docs, id_col, text_col, keep_row=True)
    return rows.select("doc_id", F.concat(*[_spans(F.col("text"), k) for k in KINDS]).alias("spans"), "document")


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with each stretch of overlapping spans replaced by the kind of its first, as ``[EMAIL]``."""
    state = "struct<at:int,parts:array<string>>"
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))

    def add(done: Column, span: Column) -> Column:
        part = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        parts = F.when(span["start"] < done["at"], done["parts"]).otherwise(F.array_append(done["parts"], part))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts")).cast(state)

    none = F.struct(F.lit(0).alias("at"), F.array().alias("parts")).cast(state)
    rest = F.char_length(text)
    return F.aggregate(ordered, none, add, lambda d: F.concat(F.array_join(d["parts"], ""), F.substring(text, d["at"] + 1, rest)))


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The rows of ``docs`` with personal data masked in the text; a ``length_col`` then holds the new length."""
    found = find_personal_data(docs, id_col, text_col)
    text = F.col(f"document.`{text_col}`")
    hit = F.size("spans") > 0
    changed = {text_col: F.when(hit, _masked(text, F.col("spans"))).otherwise(text)}
    masked = found.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns], hit.alias("__hit"))
    if length_col in docs.columns:
        new = F.char_length(f"`{text_col}`").cast(docs.schema[length_col].dataType)
        masked = masked.withColumn(length_col, F.when(F.col("__hit"), new).otherwise(F.col(length_col)))
    return masked.drop("__hit")
