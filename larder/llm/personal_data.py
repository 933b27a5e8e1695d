"""Personal data in texts: patterns propose spans, checksums confirm them, context words weigh them.

Everything is built from Spark's own functions and works on one row at a time,
so nothing is shuffled.  The patterns never look twice at a character run that
they have given up on, which keeps the time linear in the text's length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

MARK, STAND_IN = "\x00", "\x01"
"""The mark set around matches, and what stands for that character where a text already has it."""
CONTEXT_CHARS = 40
PIECES_AT_ONCE = 200
"""Pieces of a text whose matches are gathered in one list; an even number, so that each part begins outside a match."""


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def octets(text: Column) -> Column:
    """Every dot-separated part is at most 255; leading zeros don't count."""
    parts = F.transform(F.split(text, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))


def luhn(text: Column) -> Column:
    """14 to 19 digits whose check digit is right."""
    number = digits(text)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add)
    return F.when(F.length(number).between(14, 19), total % 10 == 0).otherwise(False)


def phone_length(text: Column) -> Column:
    return F.length(digits(text)).between(10, 15)


def mod97(text: Column) -> Column:
    """An account number whose remainder by 97 is one, its first four characters moved to the end."""
    plain = F.replace(text, F.lit(" "))
    moved = F.split(F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4)), "")

    def add(rest: Column, char: Column) -> Column:
        letter = char >= "A"
        return (rest * F.when(letter, 100).otherwise(10) + F.when(letter, F.ascii(char) - 55).otherwise(F.ascii(char) - 48)) % 97

    return F.when(F.length(plain).between(15, 34), F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), add) == 1).otherwise(False)


@dataclass(frozen=True)
class Kind:
    """``score`` is a confirmed span's weight; a ``context`` word shortly before it adds a quarter."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    context: str
    score: float
    least: float = 0.0
    holds: str = ""  # a character without which the pattern can't match


ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
"""Characters of an international account number, and the countries whose numbers have as many."""
ACCOUNT_REST = "|".join(rf"(?<=(?:{codes})..)(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in ACCOUNT_LENGTHS.items())

# Patterns begin with a plain character class where they can: the search then skips quickly to where a match may start.
LOCAL = "A-Za-z0-9._%+-"
KINDS = (
    Kind("email", rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda t: F.lit(True), "mail|contact|write|schreib|correo|courriel", 0.75, holds="@"),
    Kind("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", octets, "ip|host|server|address|adresse", 0.5),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", luhn, "card|visa|karte|carte|tarjeta|pay", 0.75),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", phone_length, "phone|tel|call|mobil|anruf|appel|llam", 0.5, holds="+"),
    # An account number ends where its country's numbers do, whatever follows. It needs its checksum and either a word nearby or none against it.
    Kind("iban", rf"[A-Z]{{2}}[0-9]{{2}}(?<![A-Za-z0-9].{{4}})(?:{ACCOUNT_REST})(?![A-Za-z0-9])", mod97, "iban|account|konto|compte|cuenta|bank", 0.75, 0.5),
)


def proposed(pieces: Column) -> Column:
    """Matches with their places, from a text cut at the marks: every second piece is a match.

    Matches are gathered for some pieces at a time: adding one to a list copies
    the list, which takes too long where a text has very many.
    """
    none = F.array().cast("array<struct<start:bigint,end:bigint,text:string,before:string>>")

    def add(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        match = F.struct(state["at"].alias("start"), end.alias("end"), piece.alias("text"), state["before"].alias("before"))
        return F.struct(
            end.alias("at"), (~state["inside"]).alias("inside"), F.right(piece, F.lit(CONTEXT_CHARS)).alias("before"),
            F.when(state["inside"], F.concat(state["found"], F.array(match))).otherwise(state["found"]).alias("found"))

    def add_part(state: Column, at: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.lit(False).alias("inside"), state["before"].alias("before"), none.alias("found"))
        part = F.aggregate(F.slice(pieces, at, PIECES_AT_ONCE), start, add)
        return F.aggregate(F.array(part), state, lambda s, p: F.struct(p["at"].alias("at"), p["before"].alias("before"), F.concat(s["found"], F.array(p["found"])).alias("found")))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("before"), F.array().cast("array<array<struct<start:bigint,end:bigint,text:string,before:string>>>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.size(pieces), F.lit(PIECES_AT_ONCE)), start, add_part, lambda s: F.flatten(s["found"]))


def confirmed(matches: Column, number: int, kind: Kind) -> Column:
    """Spans whose check holds, with the order of their kind and their score."""
    spans = F.transform(F.filter(matches, lambda m: kind.valid(m["text"])), lambda m: F.struct(
        m["start"].alias("start"), F.lit(number).alias("order"), m["end"].alias("end"), F.lit(kind.name).alias("kind"),
        (F.lit(kind.score) + F.when(F.lower(m["before"]).rlike(kind.context), 0.25).otherwise(0.0)).alias("score")))
    return F.filter(spans, lambda s: s["score"] >= kind.least)


def find_personal_data(documents: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """The documents with ``pii``: array of (start, order, end, kind, score) by start, then in the order of the kinds.

    Positions count code points and ends are exclusive.  Matches of one kind
    never overlap; a match that fails its check is dropped and not tried again
    in part.  Null and empty texts have an empty array.  Other columns stay; a
    column named ``pii`` is replaced.
    """
    others = [c for c in documents.columns if c != "pii"]
    text = F.replace(F.coalesce("text", F.lit("")), F.lit(MARK), F.lit(STAND_IN))
    row = documents.select(F.struct(*others).alias("row"), text.alias("plain"))
    cut = row.select("row", *[
        F.when(F.contains("plain", F.lit(k.holds)), F.split(F.regexp_replace("plain", k.pattern, f"{MARK}$0{MARK}"), MARK)).alias(f"cut{n}")
        for n, k in enumerate(kinds)])
    found = cut.select("row", *[F.when(F.size(f"cut{n}") > 1, proposed(F.col(f"cut{n}"))).alias(f"found{n}") for n in range(len(kinds))])
    spans = [F.coalesce(confirmed(F.col(f"found{n}"), n, k), F.array()) for n, k in enumerate(kinds)]
    return found.select("row.*", F.array_sort(F.concat(*spans)).alias("pii"))
