"""Every stage of the corpus pipeline on small made-up tables, odd rows and clashing columns."""

import os

import corpus_pipeline
from placeflow.llm.licenses import scan_licenses
from placeflow.llm.personal_data import trusted_patterns

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
LONG = " ".join(f"word{i}" for i in range(40))
SCHEMA = ("doc_id bigint, text string, lang string, source string, id string, position int, score double, "
          "_row string")


def tables(spark, folder, docs):
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame([(i, t, "en", s, f"own{n}", n, 7.5, "r") for n, (i, t, s) in enumerate(docs)],
                          SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


DOCS = [(1, LONG, "a"), (2, LONG + " more", "a"), (None, LONG.upper(), "b"), (3, "x " + PASSAGE, "b"),
        (None, PASSAGE + " y", "b"), (None, "clean text without an id", "b"), (None, "another clean one", "a"),
        (4, None, "a"), (5, "", None), (6, "repeated row", "a"), (6, "repeated row", "a"), (7, "b " * 200_000, "a")]


def test_stages_with_missing_ids_and_clashing_columns(spark, scratch):
    docs = tables(spark, f"{scratch}/t", DOCS)

    def texts(df):
        assert df.columns == docs.columns
        rows = df.collect()
        assert all(r.score == 7.5 and r.id == f"own{r.position}" for r in rows)
        return sorted((r.text or "")[:60] for r in rows)
    every = sorted((t or "")[:60] for _, t, _ in DOCS)
    assert texts(corpus_pipeline.keep_quality(spark, docs, f"{scratch}/t")) == every
    clean = texts(corpus_pipeline.drop_contaminated(spark, docs, f"{scratch}/t"))
    assert clean == sorted(t for t in every if "one two" not in t)
    single = texts(corpus_pipeline.drop_near_duplicates(spark, docs, f"{scratch}/t"))
    # One stays of the three near copies, of the two with the passage, and of the repeated row.
    assert len(single) == len(every) - 4 and sum(t.lower().startswith("word0") for t in single) == 1
    mixed = texts(corpus_pipeline.mix(spark, docs, f"{scratch}/t"))
    assert set(mixed) <= set(every) and "clean text without an id" in mixed


def test_whole_pipeline_and_an_empty_corpus(spark, scratch):
    tables(spark, f"{scratch}/t", DOCS)
    found = corpus_pipeline.run(spark, f"{scratch}/t").collect()
    assert found and {r.doc_id for r in found} <= {1, 2, 4, 5, 6, 7, None}
    tables(spark, f"{scratch}/none", [])
    assert corpus_pipeline.run(spark, f"{scratch}/none").collect() == []


def test_repeated_words_of_a_notice_are_no_license(spark):
    notice = "you may not use this file except in compliance with the license"
    docs = spark.createDataFrame([(1, "use this file " * 4), (2, "free of charge " * 6), (3, notice),
                                  (4, notice.replace("may not", "may surely not"))], "doc_id int, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == {1: "", 2: "", 3: "apache", 4: "apache"}


def test_patterns_are_learned_until_none_is_new(spark):
    # Four fifths of each pattern's tokens are known only once the pattern before it is trusted.
    chain = [("p0", "seed", 80, "phone"), ("p0", "a", 20, None), ("p1", "a", 20, None), ("p1", "b", 5, None),
             ("p2", "b", 5, None), ("p2", "c", 1, None), ("other", "x", 9, None)]
    tokens = spark.createDataFrame([(pattern, f"{name}{n}", kind) for pattern, name, many, kind in chain
                                    for n in range(many)], "pattern string, token string, kind string")
    assert {(r.pattern, r.learned) for r in trusted_patterns(tokens).collect()} == {
        ("p0", "phone"), ("p1", "phone"), ("p2", "phone")}
