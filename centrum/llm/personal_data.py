"""Personal data in text, found and confirmed with built-in column functions only.

Regular expressions propose spans; a checksum or a range check confirms them
(Luhn for cards, mod-97 for bank accounts, 0 to 255 for address parts); words
shortly before a span raise its score. National numbers have no checksum and are
reported only where such a word supports them.

Patterns are written so that no input makes them backtrack or recurse deeply.
To learn where matches lie, each is enclosed in control characters and the text
split there: the lengths of the pieces give the places in code points.

Defined cases: null text counts as empty; control character U+0001 in a text is
read as U+0002, which is as long and part of no pattern; kinds are searched
independently, so spans of different kinds may overlap; matches that fail their
check are dropped without a second try inside them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "national_id")

#: A match may begin where the last one ended or where no earlier character could belong to it.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: Score of a confirmed span, and the words that add to it when they stand within 40 characters before.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.6, "iban": 0.8, "national_id": 0.3}
CONTEXT = {
    "email": "mail|contact|write to", "ip": r"\bip\b|address|server|host", "card": "card|visa|credit|payment",
    "phone": "phone|call|tel|mobile|fax", "iban": "iban|account|bank|transfer",
    "national_id": r"\bssn\b|social security|national id|identity",
}
CONTEXT_WEIGHT = 0.2
#: Kinds that are reported only with a supporting word.
NEEDS_CONTEXT = ("national_id",)

SPANS = "array<struct<kind:string,begin:int,end:int,score:double>>"
PROPOSED = "array<struct<begin:int,end:int,text:string,before:string>>"
MARK = "\x01"
#: Pieces of a text that are gone through together. Lists are copied when they grow, so short ones keep the time
#: in proportion to the matches. Even, so that every section begins outside a match.
SECTION = 256


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - at, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(at % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number without spaces leaves 1 after division by 97, letters counting from 10."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, at: Column) -> Column:
        code = F.ascii(F.substring(turned, at, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def confirmed(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?){3}$")
    if kind == "card":
        return luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return mod_97(F.regexp_replace(found, " ", ""))
    return F.lit(True)


def spans_of(kind: str, text: Column) -> Column:
    """Confirmed spans of one kind, in order."""
    parts = F.split(F.regexp_replace(F.translate(text, MARK, "\x02"), PATTERNS[kind], f"{MARK}$0{MARK}"), MARK)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.lit(False).alias("inside"),
                     F.array().cast(PROPOSED).alias("found"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(state["at"].alias("begin"), end.alias("end"), part.alias("text"), state["before"].alias("before"))
        return F.struct(end.alias("at"), F.right(part, F.lit(40)).alias("before"), (~state["inside"]).alias("inside"),
                        F.when(state["inside"], F.concat(state["found"], F.array(span))).otherwise(state["found"])
                        .alias("found"))

    def section(pieces: Column, first: Column) -> Column:
        """Spans of the pieces from ``first`` on, placed from the section's own start."""
        return F.aggregate(F.slice(pieces, first, F.lit(SECTION)), start, step)

    def append(state: Column, part: Column) -> Column:
        moved = F.transform(part["found"], lambda s: F.struct(
            (s["begin"] + state["at"]).alias("begin"), (s["end"] + state["at"]).alias("end"), s["text"], s["before"]))
        return F.struct((state["at"] + part["at"]).alias("at"), F.concat(state["found"], F.array(moved)).alias("found"))

    # a list of one binds the pieces to a name, so that the text is split once and not per section
    sections = F.transform(F.array(parts), lambda pieces: F.transform(
        F.sequence(F.lit(1), F.size(pieces), F.lit(SECTION)), lambda first: section(pieces, first)))[0]
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{PROPOSED}>").alias("found"))
    proposed = F.aggregate(sections, none, append, lambda state: F.flatten(state["found"]))
    kept = F.filter(proposed, lambda s: confirmed(kind, s["text"]))

    def scored(span: Column) -> Column:
        near = F.lower(span["before"]).rlike(CONTEXT[kind])
        return F.struct(F.lit(kind).alias("kind"), span["begin"], span["end"],
                        (F.lit(SCORES[kind]) + F.when(near, CONTEXT_WEIGHT).otherwise(0.0)).alias("score"))

    spans = F.transform(kept, scored)
    if kind in NEEDS_CONTEXT:
        spans = F.filter(spans, lambda s: s["score"] > SCORES[kind])
    hint = {"email": "@", "phone": "+", "ip": ".", "national_id": "-"}.get(kind)
    # the digits of a card may all stand apart
    possible = text.contains(hint) if hint else text.rlike(r"[0-9][\x20-]?[0-9]" if kind == "card" else "[0-9]{2}")
    return F.when(possible, spans.cast(SPANS)).otherwise(F.array().cast(SPANS))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one more column per kind, named ``found_<kind>``, each an array of spans."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({f"found_{kind}": spans_of(kind, whole) for kind in KINDS})


def listed(*spans: Column) -> Column:
    """Spans as ``kind:begin:end``, joined by commas."""
    return F.array_join(F.transform(F.concat(*spans), lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets; other columns stay.

    Where spans overlap, the one that begins first wins and the rest of the other goes with it.
    """
    marked = find_personal_data(docs)
    columns = [f"found_{kind}" for kind in KINDS]
    spans = F.array_sort(F.transform(F.concat(*columns), lambda s: F.struct(s["begin"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, span["begin"] - state["at"])
        label = F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["begin"] >= state["at"], F.concat(state["kept"], F.array(label)))
                        .otherwise(state["kept"]).alias("kept"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["kept"], ""), F.substring(F.col("text"), state["at"] + 1, F.length("text")))

    new = F.when(F.size(F.concat(*columns)) > 0, F.aggregate(spans, start, step, finish)).otherwise(F.col("text"))
    return marked.withColumn("text", new).drop(*columns)
