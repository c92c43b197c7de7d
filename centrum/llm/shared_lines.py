"""Lines that many documents share, such as menus and licence notes, dropped from all of them.

Every text is exploded into lines. A line's key is the line without white space at
both ends and with A-Z in lower case; a 128-bit hash stands for it from there on. The
distinct documents of each hash are counted, hashes over the threshold are joined back
to the lines, and every text is put together again from the positions that stay.

Lines in very many documents would land in one task of that join. At most ``OFTEN``
hashes can each hold more than an ``OFTEN``-th of all sightings, so those are broadcast.

Defined cases: a null or empty text is one empty line; keys shorter than ``min_chars``
stay; rows that repeat a doc_id count as one document, rows without one by their text;
an empty table gives no rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum.session import output_path, write_table

WHITESPACE = " \t\n\x0b\x0c\r"
#: Most hashes that are broadcast.
OFTEN = 10_000


def line_key(line: Column) -> Column:
    """The line without white space at its ends, letters A-Z in lower case and all others as they are."""
    ascii_only = F.octet_length(line) == F.length(line)
    lowered = F.when(ascii_only, F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
    return F.trim(lowered, F.lit(WHITESPACE))


def hashed_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """doc_id, print, position and the two halves of the key's hash for every line of ``texts`` (doc_id, print, lines)."""
    lines = texts.select("doc_id", "print", F.posexplode("lines").alias("position", "line"))
    return (lines.select("doc_id", "print", "position", line_key(F.col("line")).alias("key"))
            .where(F.length("key") >= min_chars)
            .select("doc_id", "print", "position", F.xxhash64(F.lit(0), "key").alias("high"),
                    F.xxhash64(F.lit(1), "key").alias("low")))


def count_documents(lines: DataFrame) -> DataFrame:
    """The number of distinct documents of every hash: high, low, n_docs."""
    unnamed = F.when(F.col("doc_id").isNull(), F.col("print")).alias("unnamed")
    return lines.select("high", "low", "doc_id", unnamed).distinct().groupBy("high", "low").agg(F.count("*").alias("n_docs"))


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines found in at least ``min_docs`` documents: doc_id, text, n_lines, n_dropped, rest.

    ``rest`` is a struct of the other columns, whatever their names.
    """
    rest = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")] or [F.lit(None)])
    texts = docs.select("doc_id", F.xxhash64("text").alias("print"),
                        F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"), rest.alias("rest"))
    lines = hashed_lines(texts, min_chars)
    shared = write_table(count_documents(lines).where(F.col("n_docs") >= min_docs),
                         output_path(docs.sparkSession, "shared_lines"))
    sightings = shared.agg(F.sum("n_docs")).first()[0] or 0
    often, line = F.broadcast(shared.where(F.col("n_docs") * OFTEN > sightings)), ["high", "low"]
    seldom = shared.where(F.col("n_docs") * OFTEN <= sightings)
    dropped = lines.join(often, line, "left_semi").union(
        lines.join(often, line, "left_anti").join(seldom, line, "left_semi"))
    dropped = dropped.groupBy(F.col("doc_id").alias("id"), F.col("print").alias("of")).agg(
        F.collect_set("position").alias("dropped"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n"))
    return (texts.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("print") == F.col("of")), "left")
            .select("doc_id", text.alias("text"), F.size("lines").cast("bigint").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"), "rest"))
