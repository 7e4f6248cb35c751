"""License mentions: rolling word pairs vote for the place where a template begins."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeflow.llm.tables import gram_hash, once, words


class Template(NamedTuple):
    """A wording that shows a license.  An exact one counts only word for word."""

    label: str
    text: str
    exact: bool


# Names of licenses, found word for word.
LICENSE_NAMES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
)

# Sentences of well-known license notices, found also with small changes.
LICENSE_NOTICES = (
    Template("apache", "you may not use this file except in compliance with the license", False),
    Template("bsd", "redistribution and use in source and binary forms with or without "
                    "modification are permitted provided that the following conditions are met",
             False),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 "
                      "international license", False),
    Template("gpl", "this program is free software you can redistribute it and or modify it "
                    "under the terms of the gnu general public license as published by the "
                    "free software foundation", False),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy "
                    "of this software and associated documentation files", False),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license",
             False),
)

# Words inserted or left out may shift a notice by this much between two diagonals.
MAX_SHIFT = 3
# Share of a notice's word pairs that must be present.
MIN_SHARE = 0.6


def template_pairs(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """Hash, template number and place of every word pair of the templates.

    One more row holds the hash of no words, which every text has once at its end.
    """
    if any(len(t.text.split()) < 2 for t in templates):
        raise ValueError("a template needs two words or more")
    rows = F.array(*(F.struct(F.lit(n).alias("template"), F.lit(t.text).alias("text"))
                     for n, t in enumerate(templates)))
    pairs = (spark.range(1).select(F.inline(rows))
             .select("template", once(words(F.col("text"))).alias("w"))
             .select("template", F.posexplode(F.expr(
                 f"transform(sequence(0, size(w) - 2), i -> {gram_hash('w', 'i', 2)})"))
                 .alias("place", "pair")))
    end = spark.range(1).select(F.lit(-1).alias("template"), F.lit(0).alias("place"),
                                F.expr("xxhash64(cast(null as string))").alias("pair"))
    return pairs.unionByName(end)


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = LICENSE_NAMES + LICENSE_NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License labels of every text, with where exact templates stand.

    Every rolling word pair of a text meets the template pairs of equal hash.  Its
    place less the template's place is its diagonal: the word where the template
    would begin.  Pairs of one diagonal are votes.  An exact template is present
    where all its pairs vote for one diagonal.  For other templates, diagonals at
    most ``MAX_SHIFT`` words apart are merged into a span.  It is verified by the pairs of the
    template it holds, each counted once however often the text repeats it: at least ``MIN_SHARE`` of them must
    be there, on diagonals no further apart than the template is long.  The templates are a Python
    sequence, so their table is small enough to broadcast.

    Returns ``id_col``, ``n_words``, ``n_exact`` (places of exact templates),
    ``first_word`` and ``last_word`` (their smallest and largest start, from 0),
    ``exact_labels``, ``labels`` (both distinct, sorted, joined by commas) and
    ``score`` (largest share of a template present, 0 if none).  One row per input
    row, repeated ids and null ids included; a null or empty text has no words and
    no labels.  Other columns are ignored.
    """
    spark = docs.sparkSession
    about = F.array(*(F.struct(F.lit(t.label).alias("label"), F.lit(t.exact).alias("exact"),
                               F.lit(len(t.text.split()) - 1).alias("pairs"))
                      for t in templates))
    text = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       once(words(F.col(text_col))).alias("w"))
    pairs = text.select("row", "id", F.posexplode(F.expr(
        f"transform(sequence(0, size(w)), i -> {gram_hash('w', 'i', 2)})")).alias("word", "pair"))
    votes = (pairs.join(F.broadcast(template_pairs(spark, templates)), "pair")
             .groupBy("row", "id", "template", (F.col("word") - F.col("place")).alias("start"))
             .agg(F.collect_list("place").alias("places")))
    along = Window.partitionBy("row", "template").orderBy("start")
    is_end = F.col("template") == -1
    spans = (votes
             .withColumn("info", F.when(~is_end, F.get(about, F.col("template"))))
             .withColumn("apart", F.coalesce(
                 F.col("info.exact") | (F.col("start") - F.lag("start").over(along) > MAX_SHIFT),
                 F.lit(True)))
             .withColumn("span", F.sum(F.col("apart").cast("int")).over(along))
             .groupBy("row", "id", "template", "span")
             .agg(F.min("start").alias("start"), F.max("start").alias("last_start"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"),
                  F.any_value("info").alias("info")))
    share = F.col("votes") / F.col("info.pairs")
    close = F.col("last_start") - F.col("start") <= F.col("info.pairs")
    found = ~is_end & F.when(F.col("info.exact"), share == 1.0).otherwise((share >= MIN_SHARE) & close)
    exact = found & F.col("info.exact")

    def joined(condition):
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("info.label")))),
                            ",")

    return (spans.groupBy("row", "id")
            .agg(F.max(F.when(F.col("template") == -1, F.col("start"))).cast("long").alias("n_words"),
                 F.count(F.when(exact, 1)).alias("n_exact"),
                 F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
                 F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"),
                 joined(exact).alias("exact_labels"), joined(found).alias("labels"),
                 F.coalesce(F.max(F.when(found, share)), F.lit(0.0)).alias("score"))
            .drop("row").withColumnRenamed("id", id_col))
