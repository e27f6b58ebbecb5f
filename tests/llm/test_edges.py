"""Every text job on missing values, empty and very long texts, ties, repeated rows, empty tables and clashing columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from precinct.llm import html_text, langid, mixing, neighbours, outliers, pieces, pii, secret_scan, simhash, url_rules
from precinct.llm.jobs import piece_model

# All texts, numbers and keys here are made up for the tests.
ROWS = [
    (1, "the cat sat on the mat and the dog ran to the house " * 8, "en", "a"),
    (1, "the cat sat on the mat and the dog ran to the house " * 8, "en", "a"),
    (2, "der hund und die katze sind in dem haus mit dem kind " * 8, "de", None),
    (3, None, "en", "a"), (4, "", None, "b"), (5, " \n\t ", "de", "b"),
    (None, "mail to ann@host.example or +1 (415) 555-0100 now", None, None), (None, None, None, None),
    (7, "\u2581 \U0001F600 \x00 é", "fr", "a"), (8, "word " * 60_000, "en", "c"), (9, "x" * 50_000, "en", "c"),
    (10, "12345", "en", "c"),
]
SCHEMA = "doc_id long, text string, lang string, source string"
CLASH = ["score", "size", "root", "ids", "kept", "group", "key", "u", "copies", "row", "print", "spans"]
# Names of the jobs' own temporary columns.
OWN = ["_size", "_draw", "_place", "_cut", "_of", "_row", "_rest", "_step", "_words", "_before", "_source", "_weight", "_sum", "_a", "_in", "_part", "_mono",
       "_rows", "_offset", "_key", "_key2", "first_id", "unnamed", "one", "two"]


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.createDataFrame(ROWS, SCHEMA)
    return table.withColumns({c: F.lit("extra") for c in CLASH}).withColumn("n_chars", F.length("text").cast("long"))


def jobs(docs):
    languages, field, model = langid.learn(docs), pii.learn(docs), pieces.Transducer.load(piece_model())
    return {
        "outliers": outliers.judge(docs), "copies": simhash.near_copies(docs), "mix": mixing.mix(docs),
        "language": langid.identify(docs, languages, ["doc_id"]), "personal": pii.personal_data(docs, field),
        "pieces": pieces.encode(docs, model, ["doc_id"]), "secrets": secret_scan.scan(docs)}


def test_every_row_gets_a_result(docs):
    for name, result in jobs(docs).items():
        assert result.count() == len(ROWS), name


def test_empty_tables_give_empty_results(docs):
    for name, result in jobs(docs.limit(0)).items():
        assert result.count() == 0, name


def test_pages_and_vectors(spark):
    pages = spark.createDataFrame([(1, None, None), (1, "", ""), (None, "x://", "<p>"), (4, "no scheme", "<" * 5000)],
                                  "page_id long, url string, html string").withColumn("text", F.lit("extra"))
    for table, n in ((pages, 4), (pages.limit(0), 0)):
        assert html_text.extract(table, ["page_id", "url"]).count() == n
        assert [r["verdict"] for r in url_rules.judge(table).collect()] == ["allow"] * n
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (3, [1.0, 0.0]), (2, [1.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [1.0, None]),
            (7, [float("nan"), 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (9, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit("extra"))
    found = neighbours.nearest(vectors, F.col("vec_id") % 100 == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, 0.0), (0, 2, 3, 0.0), (0, 3, 9, 2.0)]
    assert neighbours.nearest(vectors.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_pipeline_stages_keep_columns(spark, docs):
    for table in (docs, docs.limit(0)):
        now = table
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            after = stage(spark, now, "").checkpoint()
            if number < len(corpus_pipeline.STAGES) - 1:
                assert after.schema.simpleString() == docs.schema.simpleString()
            now = after
        assert (now.count() > 0) == (table is docs)


def test_own_names_do_not_touch_columns(spark, docs):
    table = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in OWN})
    mixed = mixing.mix(table)
    for result in (mixed, *(stage(spark, table, "") for _, stage in corpus_pipeline.STAGES[:-1])):
        for row in result.select("doc_id", *OWN).collect():
            assert [row[c] for c in OWN] == [row["doc_id"] is not None and f"{c}{row['doc_id']}" or None for c in OWN]


def test_pipeline_decisions(spark, docs):
    named = corpus_pipeline.known_language(spark, docs, "").checkpoint()
    assert {r["doc_id"] for r in named.collect()} == {1, 2, None, 7, 8, 9}
    single = corpus_pipeline.one_of_near_copies(spark, named, "")
    assert sorted(r["doc_id"] or 0 for r in single.collect()) == [0, 1, 2, 7, 8, 9]
    clean = corpus_pipeline.without_personal_data(spark, docs.where("doc_id is null and text is not null"), "").first()
    assert clean["text"] == "mail to <email> or <phone> now" and clean["n_chars"] == len(clean["text"])
