"""Column type inference over export data and conformance with the
declared schema.

Inference is one aggregation over all data lines: for every column it asks
whether all non-empty values are 32-bit integers, 64-bit integers, finite
decimal numbers or timestamps, and picks the narrowest type that fits them
all, falling back to ``string``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.functions.text import (
    is_double_text,
    is_int32_text,
    is_int64_text,
    is_timestamp_text,
)
from adlytics.sources import exports

# Candidate types, narrowest first. Every 32-bit integer is also a 64-bit
# integer and a decimal number, so the numeric types form a chain; a
# timestamp is never a number.
_NUMERIC = ("integer", "bigint", "double")
_TIMESTAMP, _OTHER = 3, 4


def value_type_code(text: Column) -> Column:
    """The narrowest candidate type of one non-empty value: 0 integer, 1
    bigint, 2 double, 3 timestamp, 4 anything else; NULL for empty text.
    The cases are tried in order and stop at the first that fits."""
    present = text.isNotNull() & (text != F.lit(""))
    return (
        F.when(~present, F.lit(None))
        .when(is_int32_text(text), F.lit(0))
        .when(is_int64_text(text), F.lit(1))
        .when(is_double_text(text), F.lit(2))
        .when(is_timestamp_text(text), F.lit(_TIMESTAMP))
        .otherwise(F.lit(_OTHER))
    )


def type_codes(names: Sequence[str], counted: Column | None = None) -> list[Column]:
    """The type code of each ``_raw_<name>``, NULL on lines that are not ``counted``."""
    codes = {n: value_type_code(F.col(f"_raw_{n}")) for n in names}
    return [(c if counted is None else F.when(counted, c)).alias(f"_code_{n}") for n, c in codes.items()]


def code_ranges(names: Sequence[str]) -> list[Column]:
    """Aggregates for the lowest and the highest type code of each name."""
    return [f(f"_code_{n}").alias(f"{end}_{n}") for n in names for f, end in ((F.min, "lo"), (F.max, "hi"))]


def types_of_ranges(ranges: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per name: ``(name, inferred_type)`` from the one row of
    :func:`code_ranges`: the narrowest numeric type all values fit, else
    ``timestamp`` if all are timestamps, else ``string`` (also for a column
    without values)."""
    structs = []
    for n in names:
        lo, hi = F.col(f"lo_{n}"), F.col(f"hi_{n}")
        inferred = F.when(hi.isNull(), F.lit("string"))
        for code, type_name in enumerate(_NUMERIC):
            inferred = inferred.when(hi == code, F.lit(type_name))
        inferred = inferred.when((lo == _TIMESTAMP) & (hi == _TIMESTAMP), F.lit("timestamp"))
        structs.append(
            F.struct(F.lit(n).alias("name"), inferred.otherwise(F.lit("string")).alias("inferred_type"))
        )
    return ranges.select(F.inline(F.array(*structs)))


def inferred_types(data: DataFrame, names: Sequence[str]) -> DataFrame:
    """``(name, inferred_type)`` over the non-empty values of the data lines
    that have as many fields as there are ``names``."""
    full = data.filter(F.col("n_fields") == F.lit(len(names)))
    return types_of_ranges(full.select(*type_codes(names)).agg(*code_ranges(names)), names)


def misordered_files(lines: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per declared name: the number of files whose header puts it at
    another position than declared. Reads only the first line of each file."""
    headers = exports.file_headers(exports.line_text(lines), fields)
    structs = [
        F.struct(
            F.lit(n).alias("name"),
            F.count_if(
                (F.col(f"_pos_{n}") > 0) & (F.col(f"_pos_{n}") != F.lit(i + 1))
            ).alias("files_misordered"),
        )
        for i, (n, _) in enumerate(fields)
    ]
    return headers.agg(F.array(*structs).alias("_m")).select(F.inline("_m"))


def schema_conformance(
    lines: DataFrame, declared: DataFrame, fields: Sequence[tuple[str, str]]
) -> DataFrame:
    """Per declared field: declared and inferred type, whether they match, and
    how many files place the field elsewhere.

    ``declared`` is the schema table ``(position, name, type, nullable)``.
    """
    types = inferred_types(exports.data_lines(lines, fields), [n for n, _ in fields])
    return conformance_of_types(types, lines, declared, fields)


def conformance_of_types(
    inferred: DataFrame, lines: DataFrame, declared: DataFrame, fields: Sequence[tuple[str, str]]
) -> DataFrame:
    """:func:`schema_conformance` from types already inferred from ``lines``."""
    misordered = misordered_files(lines, fields)
    return (
        declared.select("position", "name", F.col("type").alias("declared_type"))
        .join(inferred, "name", "left")
        .join(misordered, "name", "left")
        .select(
            "position",
            "name",
            "declared_type",
            "inferred_type",
            (F.col("inferred_type") == F.col("declared_type")).alias("type_matches"),
            F.coalesce("files_misordered", F.lit(0)).cast("long").alias("files_misordered"),
        )
    )


def conformance_status(conformance: DataFrame) -> DataFrame:
    """One row: whether every field has its declared type (``conforms``), and
    the names of those that do not (``failed_fields``, in file order)."""
    failed = F.when(~F.coalesce("type_matches", F.lit(False)), F.struct("position", "name"))
    names = F.transform(F.sort_array(F.collect_list(failed)), lambda f: f["name"])
    return conformance.agg(names.alias("failed_fields")).select(
        (F.size("failed_fields") == 0).alias("conforms"), "failed_fields"
    )


class SchemaMismatch(ValueError):
    """The data does not conform to the declared schema."""


def require_conformance(conformance: DataFrame) -> None:
    """Raise :class:`SchemaMismatch` naming the fields whose inferred type
    differs from the declared one. Reads at most one row per field."""
    bad = conformance.filter(~F.coalesce("type_matches", F.lit(False))).collect()
    if bad:
        detail = ", ".join(f"{r['name']}: {r['declared_type']} vs {r['inferred_type']}" for r in bad)
        raise SchemaMismatch(f"fields not matching the declared schema: {detail}")


def read_inferred(lines: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """The export data lines with the header's names and types inferred from
    the data, as a CSV reader with inference would give them: every
    non-blank, non-header line, a field that does not parse as its column's
    inferred type read as NULL.

    Two passes, like a CSV reader with inference: one to infer, one to read.
    """
    data = exports.data_lines(lines, fields)
    names = [n for n, _ in fields]
    rows = inferred_types(data, names).collect()
    types = {r["name"]: r["inferred_type"] for r in rows}
    return data.select(
        "file_name",
        "line_no",
        *[exports.typed_value(types[n], F.col(f"_raw_{n}")).alias(n) for n in names],
    )
