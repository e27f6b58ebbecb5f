"""CSV-line ingestion agrees with a plain-Python reading of the same rules."""

import os
import re

import pytest

from compare import bag
from precinct import jobs
from precinct.sources.tables import RAW_COLUMNS, RAW_FLAG_COLUMNS, read_export_lines

_FIELD = re.compile(r'"((?:[^"]|"")*)"|([^,"]*)')


def split(line):
    """Fields of a line, or None when the line breaks the quoting rules."""
    fields, pos = [], 0
    while True:
        m = _FIELD.match(line, pos)
        quoted, bare = m.group(1), m.group(2)
        fields.append(quoted.replace('""', '"') if quoted is not None else bare)
        pos = m.end()
        if pos == len(line):
            return fields
        if line[pos] != ",":
            return None
        pos += 1


def brute_force(lines):
    by_file = {}
    for f, n, text in lines:
        by_file.setdefault(f, {})[n] = text
    malformed, records = [], []
    for f, numbered in by_file.items():
        header = split(numbered.get(1, ""))
        names = [h.replace(" ", "_") for h in header] if header is not None else []
        bad = []
        if header is None or any(names.count(c) != 1 for c in RAW_COLUMNS):
            bad.append(1)
        rows = []
        for n in sorted(numbered):
            text = numbered[n]
            if n == 1 or text == "":
                continue
            fields = split(text)
            ok = fields is not None and len(fields) == len(names)
            if ok:
                rec = dict(zip(names, [v if v != "" else None for v in fields]))
                ok = all(rec.get(c) in (None, "true", "false") for c in RAW_FLAG_COLUMNS)
            if not ok:
                bad.append(n)
            else:
                rows.append(tuple((rec[c] == "true" if rec[c] is not None else None) if c in RAW_FLAG_COLUMNS
                                  else rec[c] for c in RAW_COLUMNS))
        malformed += [(f, n, numbered[n]) for n in bad]
        if not bad:
            records += rows
    return malformed, records


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_ingestion_matches_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lines = [tuple(r) for r in read_export_lines(spark, d).collect()]
    malformed, records = brute_force(lines)
    assert malformed, "the extract holds malformed lines on purpose"
    assert bag(jobs.quarantine_malformed_lines(spark, d).collect()) == bag(malformed)
    assert bag(jobs.ingest_csv_extract(spark, d).collect()) == bag(records)


def _render(value):
    """CSV text of one field: quoted when it holds a comma, a quote or edge blanks, or is empty text."""
    if value is None:
        return ""
    if value == "" or any(ch in value for ch in ',"') or value != value.strip():
        return '"' + value.replace('"', '""') + '"'
    return value


def test_split_and_unquote_round_trip_random_fields(spark):
    import random

    from pyspark.sql import functions as F

    from precinct.sources.csv_lines import LINE_PATTERN, split_fields, unquote

    rng = random.Random(11)
    alphabet = ['a', 'b', 'Z', '0', ' ', ',', '"', 'é', '-', '/']
    cases = []
    for _ in range(400):
        fields = []
        for _ in range(rng.randint(1, 8)):
            kind = rng.random()
            fields.append(None if kind < 0.15 else "" if kind < 0.2
                          else "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12))))
        cases.append((",".join(_render(f) for f in fields), fields))
    df = spark.createDataFrame([(line,) for line, _ in cases], "line string")
    out = df.select("line", F.col("line").rlike(LINE_PATTERN).alias("ok"),
                    F.transform(split_fields(F.col("line")), unquote).alias("values")).collect()
    got = {r.line: (r.ok, r.values) for r in out}
    for line, fields in cases:
        ok, values = got[line]
        # Quoted empty text reads as NULL too: an empty field, quoted or not, is NULL.
        assert ok and values == [f if f != "" else None for f in fields], (line, values, fields)


@pytest.mark.parametrize("line", ['a,"b', 'a"b,c', '"a"b,c', '"a""', 'x,"y"z'])
def test_malformed_quoting_is_rejected(spark, line):
    from pyspark.sql import functions as F

    from precinct.sources.csv_lines import LINE_PATTERN

    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(F.col("line").rlike(LINE_PATTERN)).first()[0] is False
    assert split(line) is None
