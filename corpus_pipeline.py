"""Prepare a document corpus for training: filter, deduplicate, decontaminate, mix, tokenize.

``STAGES`` lists the steps.  Each takes ``(spark, docs, data_dir)``, works on all
documents that the step before kept, and returns a DataFrame; all but the last return
the columns of ``docs``.  :func:`run` applies them to the ``documents`` table and writes
every result to the shared folder, so a step never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.decontamination import find_contamination
from placeflow.llm.mixing import mix_sources
from placeflow.llm.near_duplicates import near_duplicates
from placeflow.llm.quality import fit_quality, score_quality
from placeflow.llm.queries import END_ID, held_out, tokenizer_path
from placeflow.llm.tables import materialize, read
from placeflow.llm.token_files import read_token_files, write_token_files
from placeflow.session import run_dir


# Column that tells documents apart: their id or, without one, a hash of their text.
KEY = "_document"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.coalesce("doc_id", F.xxhash64("text")))


def _renamed(keyed: DataFrame, *columns: str) -> DataFrame:
    """The documents as operators read them, with the key as their id."""
    return keyed.select(F.col(KEY).alias("doc_id"), *columns)


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects (score below 0.5).

    A ``score`` column of the documents themselves stays as it is.
    """
    model = fit_quality(docs, read(spark, data_dir, "labels").where(~held_out()))
    own = docs.withColumnRenamed("score", "_own_score")
    return score_quality(own, model).where("score >= 0.5").select(*own.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each id.

    Documents without an id take part like the others, told apart by their texts.
    """
    keyed = _keyed(docs)
    found = near_duplicates(_renamed(keyed, "text"))
    others = found.where("not kept").select(F.col("doc_id").alias(KEY)).distinct()
    rest = keyed.join(materialize(others, "near-copies"), KEY, "left_anti")
    repeated = materialize(keyed.groupBy(KEY).count().where("count > 1").select(KEY), "repeated-ids")
    once = rest.join(repeated, KEY, "left_semi").dropDuplicates([KEY])
    return rest.join(repeated, KEY, "left_anti").unionByName(once).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark, with or without an id."""
    keyed = _keyed(docs)
    found = find_contamination(_renamed(keyed, "text"), read(spark, data_dir, "benchmark"))
    hit = materialize(found.where("n_hit > 0").select(F.col("doc_id").alias(KEY)).distinct(), "contaminated")
    return keyed.join(hit, KEY, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their targets, in training order.

    Documents go in whole: a last reading of less than half a document is left out.  Each
    document without an id has a plan of its own.
    """
    keyed = _keyed(docs)
    plan = mix_sources(_renamed(keyed, "text", "source")).dropDuplicates(["doc_id"]).select(
        F.col("doc_id").alias(KEY), F.explode(F.slice(
            "positions", F.lit(1), F.round(F.col("taken") / F.greatest("size", F.lit(1)))
            .cast("int"))).alias("_position"))
    return keyed.join(plan, KEY).orderBy("_position", KEY).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token files and list the documents they hold."""
    path = run_dir(spark, "corpus-tokens")
    write_token_files(docs, path, tokenizer_path(), END_ID)
    return read_token_files(spark, path)


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the last stage's result."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
