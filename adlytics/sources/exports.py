"""Delivery export files, read from their raw lines.

An export is a CSV file with a header. Its lines are stored one row per
physical line as ``(file_name, arrived_at, line_no, line)``. Reading them
here rather than with a CSV reader keeps line numbers, so every rejected
line can be reported, and applies strict rules that a CSV reader relaxes:

* one trailing carriage return is dropped from every line, and a leading
  byte-order mark from line 1;
* line 1 is the header; its names fix which field holds which column, so
  files with reordered columns load correctly;
* blank lines and lines equal to the header are skipped;
* other lines split at every comma (there is no quoting); a line is valid
  when it has exactly as many fields as there are declared columns and
  every non-empty field parses exactly as its declared type, without
  trimming. Empty fields are NULL.

Plan shape: the header of each file is turned into per-column field
positions on the small side (one row per file) and joined to the lines by
file name. Adaptive execution turns the join into a broadcast when the
header table is small and splits the partition of a very large file.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.columns import DECLARED_FIELDS, SPARK_TYPES
from adlytics.functions.text import (
    is_double_text,
    is_int32_text,
    is_int64_text,
    is_timestamp_text,
    strip_one_suffix,
)

BOM = "\ufeff"

# Line kinds after parsing.
HEADER, BLANK, VALID, REJECTED = "header", "blank", "valid", "rejected"

# Reasons a data line is rejected. A file without a line 1 has no header to
# place its fields by.
FIELD_COUNT, BAD_VALUE, NO_HEADER = "field_count", "bad_value", "no_header"

_TYPE_CHECKS = {
    "integer": is_int32_text,
    "int": is_int32_text,
    "bigint": is_int64_text,
    "long": is_int64_text,
    "double": is_double_text,
    "timestamp": is_timestamp_text,
}


def type_check(declared_type: str, text: Column) -> Column:
    """Whether non-empty ``text`` parses exactly as ``declared_type``."""
    check = _TYPE_CHECKS.get(declared_type)
    return F.lit(True) if check is None else check(text)


def typed_value(declared_type: str, text: Column) -> Column:
    """``text`` converted to the Spark type of ``declared_type``; NULL for
    empty or unparsable text."""
    spark_type = SPARK_TYPES[declared_type]
    ok = (text != F.lit("")) & type_check(declared_type, text)
    return F.when(ok, text.try_cast(spark_type)).cast(spark_type)


def line_text(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line without one trailing carriage return and, on
    line 1, without a leading byte-order mark."""
    text = strip_one_suffix(F.col("line"), "\r")
    text = F.when(
        (F.col("line_no") == 1) & text.startswith(BOM), text.substr(F.lit(2), F.length(text))
    ).otherwise(text)
    return lines.withColumn("text", text)


def _pos(name: str) -> str:
    return f"_pos_{name}"


def _materialize(df: DataFrame) -> DataFrame:
    """Return ``df`` through a generator, so its columns are computed once.

    Catalyst pushes filters through projections by substituting each
    column's definition into the predicate; on the parser's derived columns
    that would re-split the line and re-check its fields for every reference.
    A filter cannot pass a generator, so it stops here and reads the
    computed columns.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def file_headers(texts: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per file: the header text, its names and, for every declared
    column, the 1-based field position the header gives it (0 if absent)."""
    names = F.split(F.col("text"), ",", -1)
    return texts.filter(F.col("line_no") == 1).select(
        "file_name",
        F.col("text").alias("header"),
        names.alias("header_names"),
        *[F.array_position(names, n).cast("int").alias(_pos(n)) for n, _ in fields],
    )


def data_lines(lines: DataFrame, fields: Sequence[tuple[str, str]] = DECLARED_FIELDS) -> DataFrame:
    """The data lines (not blank, not a header), without a check of any value.

    Returns the input columns plus ``n_fields`` and a ``_raw_<name>`` text for
    each of ``fields``, NULL where the line or its file's header lacks it. The
    types of ``fields`` play no part, so pass only those that are needed.
    """
    texts = line_text(lines)
    joined = texts.join(file_headers(texts, fields), "file_name", "left")
    skipped = (F.col("line_no") == 1) | (F.col("text") == F.col("header")) | (F.col("text") == F.lit(""))
    data = joined.filter(~F.coalesce(skipped, F.lit(False))).withColumn("_parts", F.split("text", ",", -1))
    return data.select(
        *lines.columns,
        F.size("_parts").alias("n_fields"),
        *[F.get("_parts", F.col(_pos(n)) - 1).alias(f"_raw_{n}") for n, _ in fields],
    )


class _Steps(NamedTuple):
    """The columns that each step of :func:`parse_lines` adds."""

    raw: list[Column]
    checks: list[Column]
    first_bad: Column
    kind: Column
    outcome: list[Column]


@lru_cache(maxsize=16)
def _steps(fields: tuple[tuple[str, str], ...]) -> _Steps:
    """The parser's columns for ``fields``.

    They don't depend on the lines, so they are built once: streams and daily
    runs parse many small batches, and building them takes longer than parsing one.
    """
    parts = F.col("_parts")
    raw = []
    for name, _ in fields:
        pos = F.col(_pos(name))
        raw.append(F.when(pos > 0, F.try_element_at(parts, pos)).alias(f"_raw_{name}"))

    # Whether each field is empty or parses as its declared type.
    empty = {n: F.coalesce(F.col(f"_raw_{n}"), F.lit("")) == F.lit("") for n, _ in fields}
    checks = [empty[n].alias(f"_empty_{n}") for n, _ in fields]
    checks += [(empty[n] | type_check(t, F.col(f"_raw_{n}"))).alias(f"_ok_{n}") for n, t in fields]

    # First declared field, in header order, whose non-empty text does not parse.
    failures = [
        F.when(~F.col(f"_ok_{n}"), F.struct(F.col(_pos(n)).alias("pos"), F.lit(n).alias("name")))
        for n, _ in fields
    ]
    first_bad = F.array_min(F.array_compact(F.array(*failures)))["name"]

    is_header = (F.col("line_no") == 1) | (F.col("text") == F.col("header"))
    wrong_count = F.col("n_fields") != F.lit(len(fields))
    kind = (
        F.when(F.coalesce(is_header, F.lit(False)), F.lit(HEADER))
        .when(F.col("text") == F.lit(""), F.lit(BLANK))
        .when(
            F.col("header").isNull() | wrong_count | F.col("_first_bad").isNotNull(),
            F.lit(REJECTED),
        )
        .otherwise(F.lit(VALID))
    )
    reason = (
        F.when(F.col("kind") != F.lit(REJECTED), F.lit(None).cast("string"))
        .when(F.col("header").isNull(), F.lit(NO_HEADER))
        .when(wrong_count, F.lit(FIELD_COUNT))
        .otherwise(F.lit(BAD_VALUE))
    )
    column_name = F.when(reason == F.lit(BAD_VALUE), F.col("_first_bad"))
    typed = [
        F.when(
            ~F.col(f"_empty_{n}") & F.col(f"_ok_{n}"), F.col(f"_raw_{n}").try_cast(SPARK_TYPES[t])
        )
        .cast(SPARK_TYPES[t])
        .alias(n)
        for n, t in fields
    ]
    outcome = [reason.alias("reason"), column_name.alias("column_name"), *[F.col(f"_raw_{n}") for n, _ in fields], *typed]
    return _Steps(raw, checks, first_bad.alias("_first_bad"), kind.alias("kind"), outcome)


def parse_lines(
    lines: DataFrame, fields: Sequence[tuple[str, str]] = DECLARED_FIELDS
) -> DataFrame:
    """Classify and parse every stored line.

    Returns the input columns plus ``text``, ``kind`` (header, blank, valid
    or rejected), ``n_fields``, ``reason`` and ``column_name`` for rejected
    lines, a ``_raw_<name>`` text and a typed column per declared field.
    """
    steps = _steps(tuple((n, t) for n, t in fields))
    texts = line_text(lines)
    joined = texts.join(file_headers(texts, fields), "file_name", "left").withColumn(
        "_parts", F.split(F.col("text"), ",", -1)
    )
    positions = [_pos(n) for n, _ in fields]
    with_raw = _materialize(
        joined.select(
            *lines.columns, "text", "header", F.size("_parts").alias("n_fields"), *steps.raw, *positions
        )
    )
    checked = _materialize(with_raw.select("*", *steps.checks))
    classified = checked.select("*", steps.first_bad).select("*", steps.kind)
    return classified.select(*lines.columns, "text", "kind", "n_fields", *steps.outcome)


def outcomes(parsed: DataFrame, fields: Sequence[tuple[str, str]] = DECLARED_FIELDS) -> DataFrame:
    """The valid and rejected lines with only what :func:`records` and
    :func:`rejects` return of them, for keeping; the text of valid lines is
    left out."""
    line = F.when(F.col("kind") == REJECTED, F.col("line")).alias("line")
    return parsed.filter(F.col("kind").isin(VALID, REJECTED)).select(
        "file_name", "line_no", "arrived_at", "kind", line, "reason", "column_name", *[n for n, _ in fields]
    )


def records(parsed: DataFrame, fields: Sequence[tuple[str, str]] = DECLARED_FIELDS) -> DataFrame:
    """Typed records of the valid lines: ``file_name``, ``line_no``, the
    declared columns, and ``arrived_at`` last."""
    return parsed.filter(F.col("kind") == VALID).select(
        "file_name", "line_no", *[n for n, _ in fields], "arrived_at"
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Every rejected data line with the reason and the first offending column."""
    return parsed.filter(F.col("kind") == REJECTED).select(
        "file_name", "line_no", "line", "reason", "column_name"
    )
