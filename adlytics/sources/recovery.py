"""Rejected export lines whose meaning is plain, read after all.

Only fields that don't parse as their declared type are touched:

* spaces and tabs around the text are dropped;
* a text for "nothing" (see NOTHING) is NULL;
* an integer may end in a point and zeros;
* a timestamp may have slashes between its date parts, a `T` before its time,
  one digit for month, day or hour, and a final `Z`; its wall-clock time stays.

A line with any other fault stays rejected, so no value is ever guessed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.columns import DECLARED_FIELDS
from adlytics.sources.exports import BAD_VALUE, REJECTED, VALID, typed_value

#: Texts, in lower case, by which exporting tools write a missing value.
NOTHING = ("", "null", "n/a", "#n/a", "nan", "-")

#: The state of a line that parses once it is mended.
RECOVERED = "recovered"

_WHOLE_NUMBER = r"^([+-]?[0-9]+)\.0+\z"
_LOOSE_TIMESTAMP = (
    r"^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})[ T]([0-9]{1,2})(:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)Z?\z"
)


def mended_text(declared_type: str, text: Column) -> Column:
    """``text`` as the strict parser takes it if its meaning is plain, and empty
    if it says that there is no value."""
    text = F.btrim(text, F.lit(" \t"))
    if declared_type in ("integer", "int", "bigint", "long"):
        mended = F.regexp_replace(text, _WHOLE_NUMBER, "$1")
    elif declared_type == "timestamp":
        # Every part gets a leading zero, and those that now have three digits lose it.
        padded = F.regexp_replace(text, _LOOSE_TIMESTAMP, "$1-0$2-0$3 0$4$5")
        mended = F.regexp_replace(padded, r"(?<=[- ])0([0-9]{2})(?=[-: ])", "$1")
    else:
        mended = text
    return F.when(F.lower(text).isin(*NOTHING), F.lit("")).otherwise(mended)


def mend_lines(parsed: DataFrame, fields: Sequence[tuple[str, str]] = DECLARED_FIELDS) -> DataFrame:
    """The data lines of ``parsed`` (from `parse_lines`), mended where possible.

    Returns ``file_name``, ``line_no``, ``arrived_at``, the declared columns,
    ``mended_columns`` (the names of mended fields, in declared order, joined by
    commas), ``line``, ``reason`` and ``column_name`` as they were, and ``state``:
    valid, recovered or rejected.
    """
    names = [n for n, _ in fields]
    data = parsed.where(F.col("kind").isin(VALID, REJECTED))
    faulty = {
        n: (F.col("reason") == BAD_VALUE) & (F.col(f"_raw_{n}") != "") & F.col(n).isNull() for n in names
    }
    texts = data.select(
        "*", *[F.when(faulty[n], mended_text(t, F.col(f"_raw_{n}"))).alias(f"_mended_{n}") for n, t in fields]
    )
    typed = texts.select(
        "file_name", "line_no", "arrived_at", "line", "kind", "reason", "column_name",
        *[f"_mended_{n}" for n in names],
        *[F.coalesce(F.col(n), typed_value(t, F.col(f"_mended_{n}"))).alias(n) for n, t in fields],
    )
    still_faulty = F.lit(False)
    for n in names:
        still_faulty |= F.coalesce(F.col(f"_mended_{n}") != "", F.lit(False)) & F.col(n).isNull()
    recovered = (F.col("reason") == BAD_VALUE) & ~still_faulty
    return typed.select(
        "file_name", "line_no", "arrived_at", *names,
        F.concat_ws(",", *[F.when(F.col(f"_mended_{n}").isNotNull(), F.lit(n)) for n in names]).alias("mended_columns"),
        "line", "reason", "column_name",
        F.when(recovered, F.lit(RECOVERED)).otherwise(F.col("kind")).alias("state"),
    )
