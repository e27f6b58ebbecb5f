"""CSV extract files on storage: writing them, and reading them in parallel whatever their fields hold.

A quoted field may contain line breaks, so where a record starts depends on every quote before it in the file. Reading a
file in one task would settle that, but not for large files. Instead the lines of each file block are counted first: whether a block is
entered inside a quoted field follows from the quotes of the blocks before it, one number each. Then all blocks
are parsed at once. Only a record that crosses from one block into the next is put together afterwards.

Files whose headers differ from one another arrive as numbered lines instead and go through ``precinct.sources.csv_lines``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinct.session import shared_dir
from precinct.sources.tables import RAW_COLUMNS, RAW_FLAG_COLUMNS

PIECE = ["file", "start", "place", "begins", "text"]      # of a record that crosses blocks; place orders those of one block


def write_csv_extract(df: DataFrame, path: str) -> None:
    """``df`` as CSV files with a header each, from which ``read_csv_extract`` restores every value.

    Fields holding a comma, quote or line break are quoted, with inner quotes doubled. NULL is an empty field and empty text ``""``.
    """
    (df.write.option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def _lines(spark: SparkSession, path: str) -> DataFrame:
    at = F.col("_metadata")
    return (spark.read.option("lineSep", "\n").text(path)
                 .select(F.col("value"), at["file_path"].alias("file"), at["file_block_start"].alias("start")))


def _quoted_blocks(lines: DataFrame) -> dict[str, dict[int, bool]]:
    """By file and block start, whether the block is entered inside a quoted field; first blocks are left out.

    This is one flag per file block, the same order of size as the list of blocks that Spark itself plans with. A
    file that ends inside a quoted field is an error.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    blocks = lines.groupBy("file", "start").agg((F.sum(quotes) % 2).alias("odd"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    files = blocks.withColumn("entered", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1).groupBy("file").agg(
        (F.sum("odd") % 2 == 1).alias("open"), F.collect_list(F.when(F.col("start") > 0, F.struct("start", "entered"))).alias("blocks"))
    found = files.where("open or size(blocks) > 0").collect()
    if broken := sorted(r["file"] for r in found if r["open"]):
        raise ValueError(f"{len(broken)} files end inside a quoted field, the first is {broken[0]}")
    return {r["file"]: dict(map(tuple, r["blocks"])) for r in found}


def _parser(names: Sequence[str]) -> Callable[[str], pa.Table]:
    """Turns whole CSV records into text columns; a record with another number of fields is an error."""
    def parse(records: str) -> pa.Table:
        text = (records + "\n").encode()
        return pa.csv.read_csv(
            BytesIO(text), pa.csv.ReadOptions(use_threads=False, column_names=list(names), block_size=len(text) + 1),
            pa.csv.ParseOptions(newlines_in_values=True),
            pa.csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string()), null_values=[""], strings_can_be_null=True,
                                  quoted_strings_can_be_null=False))

    return parse


def _records(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """The records within blocks as columns ``names``, and the pieces of others in the columns ``PIECE``."""
    parse, piece_columns = _parser(names), PIECE
    quoted = lines.sparkSession.sparkContext.broadcast(_quoted_blocks(lines))
    kinds = [pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.string()]

    def joined(part: pa.Array) -> str:
        return "\n".join(part.to_pylist())

    def made(table: pa.Table | None, pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
        if table is not None and table.num_rows:
            none = [pa.nulls(table.num_rows, kind) for kind in kinds]
            yield from pa.table([*table.columns, *none], [*names, *piece_columns]).combine_chunks().to_batches()
        if pieces:
            none = [pa.nulls(len(pieces), pa.string())] * len(names)
            yield pa.RecordBatch.from_arrays([*none, *map(pa.array, zip(*pieces), kinds)], [*names, *piece_columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at: tuple[str, int] | None = None
        inside = headed = False                 # a quoted field; past the header
        waiting: list[str] = []                 # lines of a record that isn't complete
        begun = True                            # whether it began in this block

        def last_piece() -> list[tuple]:
            return [(*at, 1, begun, "\n".join(waiting))] if waiting else []

        for batch in batches:
            files, starts = batch.column("file"), batch.column("start").to_numpy()
            turns = (starts[1:] != starts[:-1]) | pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(turns) + 1).tolist(), batch.num_rows] if batch.num_rows else [0]
            for low, high in zip(edges, edges[1:]):
                block = files[low].as_py(), int(starts[low])
                if block != at:
                    if at:
                        yield from made(None, last_piece())
                    # A block that wasn't counted means that the files have changed since.
                    inside = block[1] > 0 and quoted.value[block[0]][block[1]]
                    at, waiting, begun, headed = block, [], not inside, block[1] > 0
                lines = batch.column("value").slice(low, high - low)
                odd = pc.count_substring(lines, '"').to_numpy() & 1
                after = (np.cumsum(odd) + inside) & 1
                begins = np.flatnonzero((after ^ odd) == 0)
                first = int(begins[0]) if len(begins) else len(lines)
                inside = bool(after[-1])
                cut = int(begins[-1]) if inside and len(begins) else len(lines)
                if first:
                    waiting.append(joined(lines[:first]))
                if first == len(lines) and inside:
                    continue
                whole = []
                if waiting and begun:
                    whole.append("\n".join(waiting))
                elif waiting:
                    yield from made(None, [(*at, 0, False, "\n".join(waiting))])
                if cut > first:
                    whole.append(joined(lines[first:cut]))
                waiting, begun = [joined(lines[cut:])] if cut < len(lines) else [], True
                table = parse("\n".join(whole)) if any(whole) else None
                if table is not None and not headed:
                    header = [column[0].as_py() for column in table.columns]
                    if header != list(names):
                        raise ValueError(f"the header of {at[0]} differs: {header}")
                    table, headed = table[1:], True
                yield from made(table, [])
        if at:
            yield from made(None, last_piece())

    schema = ", ".join([*(f"`{n}` string" for n in names), "file string, start long, place int, begins boolean, text string"])
    return lines.mapInArrow(run, schema)


def _joined_records(pieces: DataFrame, names: Sequence[str]) -> DataFrame:
    """The records that cross blocks, from their pieces in file order."""
    parse = _parser(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from parse("\n".join(batch.column(0).to_pylist())).combine_chunks().to_batches()

    order = Window.partitionBy("file").orderBy("start", "place")
    numbered = pieces.select("file", "start", "place", "text", F.count_if("begins").over(order).alias("number"))
    parts = F.array_sort(F.collect_list(F.struct("start", "place", "text")))
    text = numbered.groupBy("file", "number").agg(F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("text"))
    return text.select("text").mapInArrow(run, ", ".join(f"`{n}` string" for n in names))


def read_csv_extract(spark: SparkSession, path: str, columns: Sequence[str] = RAW_COLUMNS,
                     flags: Sequence[str] = RAW_FLAG_COLUMNS) -> DataFrame:
    """Raw incident records from CSV files at ``path``: all text, flags as booleans.

    All files share one header line, whose names are matched to ``columns`` with blanks for underscores, in any order. An empty field becomes
    NULL, a quoted empty one empty text. A flag must read 'true' or 'false' (or be empty). Any other flag, a record with too
    few or too many fields, another header, and a file that ends inside a quoted field fail the load.
    """
    names = spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(path).columns
    by_name = {c.replace(" ", "_"): c for c in names}
    missing = [c for c in columns if c not in by_name]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}")
    shared_dir(spark)
    # Stored once, since both kinds of records are read from it.
    parsed = _records(_lines(spark, path), names).checkpoint()
    text = parsed.where("text is null").select(*[F.col(f"`{n}`") for n in names]).union(_joined_records(parsed.where("text is not null").select(*PIECE), names))
    out = []
    for c in columns:
        value = F.col(f"`{by_name[c]}`")
        if c in flags:
            bad = value.isNotNull() & ~value.isin("true", "false")
            value = F.when(bad, F.raise_error(F.concat(F.lit(f"bad {c} flag: '"), value, F.lit("'")))) \
                     .otherwise(value == F.lit("true"))
        out.append(value.alias(c))
    return text.select(*out)
