"""Documents made up for the tests, with every oddity that a corpus table can have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROSE = "The river ran past the old mill and on to the sea, where nobody had ever asked for its name. "

#: doc_id, text, lang, source
ROWS = [
    (1, "One short line", "en", "a"),
    (2, "ONE SHORT LINE", "en", "a"),
    (3, "one  short line", "en", "b"),
    (4, None, "en", "a"),
    (5, "", None, "a"),
    (6, " \t\n\x0b\f\r ", "en", None),
    (7, "word", "en", "b"),
    (8, "naïve ÉCOLE école   \U0001f600́  x", "fr", "b"),
    (9, "a b c a b c a b c", "en", "a"),
    (10, PROSE * 400, "en", "a"),
    (10, PROSE * 400, "en", "a"),
    (11, PROSE * 3 + "\nshared line\nshared line\n", "en", "b"),
    (12, PROSE * 3 + "\nshared line\n", "en", "b"),
    (None, "no id here", "en", "a"),
    (13, "x" * 5000, "en", "c"),
]
#: Names that operations use for columns of their own.
CLASHING = ["score", "copy", "row", "doc", "draw", "host", "key", "digest", "fingerprint", "sequence_id", "place", "tasks"]


def odd_documents(spark: SparkSession, rows: list[tuple] = ROWS) -> DataFrame:
    schema = "doc_id long, text string, lang string, source string"
    return spark.createDataFrame(rows, schema).selectExpr("*", *[f"'own' as {name}" for name in CLASHING])


def texts_of(rows: list[tuple] = ROWS) -> list[tuple[int | None, str]]:
    return [(row[0], row[1] or "") for row in rows]


def lower(text: str) -> str:
    """A-Z in lower case, all else as it is."""
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
