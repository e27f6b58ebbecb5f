"""Loading downloaded CSV extract files that arrive as numbered text lines.

Each file starts with a header naming the raw columns (blanks for underscores) in any
order. Fields are comma-separated; a field holding a comma, a quote or surrounding
blanks is wrapped in double quotes with inner quotes doubled. A file with any malformed
line is rejected whole, so a partial file never reaches the raw table.

Splitting, unquoting and binding fields to names are regular-expression and array
functions evaluated inside Spark; a line is never handed to Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.operators.relational import broadcast_small
from precinct.session import shared_dir
from precinct.sources.tables import RAW_COLUMNS, RAW_FLAG_COLUMNS

# A field: quoted (inner quotes doubled, closing quote then a comma or the end) or bare
# (no comma, no quote). Possessive quantifiers keep matching linear on long lines.
_FIELD = '"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
LINE_PATTERN = f"^(?:{_FIELD})(?:,(?:{_FIELD}))*+$"
# Applied to the line with a comma in front, so that every match consumes its comma:
# a zero-length match would make the matcher skip the next character.
FIELD_PATTERN = f",({_FIELD})"
FLAG_TEXT = ["true", "false"]


def split_fields(line: Column) -> Column:
    """The raw fields of a well-formed line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Field text without its surrounding quotes, doubled quotes undone; empty becomes NULL."""
    inner = F.when(field.startswith('"'),
                   F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')).otherwise(field)
    return F.when(inner == "", F.lit(None).cast("string")).otherwise(inner)


def _header_names(fields: Column) -> Column:
    return F.transform(fields, lambda f: F.regexp_replace(unquote(f), " ", "_"))


def _position(name: str) -> Column:
    """Where the header names a column; NULL if it does not."""
    return F.nullif(F.array_position(F.col("_names"), name).cast("int"), F.lit(0))


def parse_lines(lines: DataFrame, columns: Sequence[str] = RAW_COLUMNS,
                flags: Sequence[str] = RAW_FLAG_COLUMNS) -> DataFrame:
    """Every line with its parsed fields, its file's header and a ``malformed`` verdict."""
    expected = F.array(*[F.lit(c) for c in columns])
    parsed = lines.select(
        "file_name", "line_number", "line",
        F.col("line").rlike(LINE_PATTERN).alias("_well_formed"),
        F.transform(split_fields(F.col("line")), unquote).alias("_values"),
    )
    headers = (parsed.where(F.col("line_number") == 1)
                     .select("file_name",
                             F.col("_well_formed").alias("_header_ok"),
                             _header_names(split_fields(F.col("line"))).alias("_names")))
    # Each expected column named exactly once; other names may appear and are ignored.
    names_each_once = F.forall(expected, lambda c: F.size(F.filter(F.col("_names"), lambda n: n == c)) == 1)
    headers = headers.withColumn("_header_ok", F.col("_header_ok") & names_each_once)
    joined = parsed.join(broadcast_small(headers), "file_name", "left")

    def value_of(name: str) -> Column:
        return F.try_element_at(F.col("_values"), _position(name))

    flag_ok = None
    for f in flags:
        v = value_of(f)
        ok = v.isNull() | v.isin(FLAG_TEXT)
        flag_ok = ok if flag_ok is None else flag_ok & ok
    is_header = F.col("line_number") == 1
    data_ok = (F.col("_well_formed") & (F.size("_values") == F.size("_names")) & flag_ok)
    malformed = (F.when(is_header, ~F.coalesce(F.col("_header_ok"), F.lit(False)))
                  .when(F.col("line") == "", F.lit(False))
                  .otherwise(~F.coalesce(data_ok, F.lit(False))))
    return joined.select("*", malformed.alias("malformed"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_number, line) of every malformed line."""
    return parse_lines(lines).where("malformed").select("file_name", "line_number", "line")


def accepted_records(lines: DataFrame, columns: Sequence[str] = RAW_COLUMNS,
                     flags: Sequence[str] = RAW_FLAG_COLUMNS) -> DataFrame:
    """Records of files with no malformed line, fields bound to columns by header name.

    Empty fields, quoted or not, become NULL; flags become booleans; other text is kept
    exactly.
    """
    parsed = parse_lines(lines, columns, flags)
    shared_dir(lines.sparkSession)
    rejected = broadcast_small(parsed.where("malformed").select("file_name").distinct().checkpoint())
    data = (parsed.where((F.col("line_number") > 1) & (F.col("line") != ""))
                  .join(rejected, "file_name", "left_anti"))
    out = []
    for c in columns:
        v = F.try_element_at(F.col("_values"), _position(c))
        out.append((v == F.lit("true")).alias(c) if c in flags else v.alias(c))
    return data.select(*out)
