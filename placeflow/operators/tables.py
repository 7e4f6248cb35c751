"""General table jobs: word counts, global means, keyed concatenation,
sorting, previews, row counts and approximate aggregates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeflow.functions.text import col_of


def space_tokens(text: Column | str) -> Column:
    """Tokens of splitting at every single space, trailing empty tokens dropped.

    An empty text gives one empty token, a text of only spaces none; leading
    and inner empty tokens are kept.  Only U+0020 separates tokens.
    """
    c = col_of(text)
    body = F.regexp_replace(c, r" +\z", "")
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(body == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(body, " ", -1)))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of each distinct token over all lines: ``word``, ``count``."""
    return (lines.select(F.explode(space_tokens(col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def mean_value(df: DataFrame, col: str) -> DataFrame:
    """Global ``total``, ``n`` and ``mean`` of a column, nulls ignored.

    One pass with partial aggregation; no non-null value gives n = 0 and null
    total and mean.
    """
    return (df.agg(F.sum(col).cast("double").alias("total"), F.count(col).alias("n"))
            .withColumn("mean", F.try_divide(F.col("total"), F.col("n"))))


def concat_by_key(pairs: DataFrame, key: str, value: str, order_by: str,
                  out: str = "values", partitions: int | None = None) -> DataFrame:
    """Concatenate each key's non-null values in ``order_by`` order, no separator.

    Two levels, so no task ever gathers all values of a key: the pairs are
    range-partitioned by (key, order), which spreads a key holding a large
    share of the rows over several partitions; each partition joins its slice
    of every key, and the slices are then joined in order.  Only the finished
    text of a key, whatever its size, is assembled in one place.  Without ``partitions``
    Spark sizes them by the data.
    """
    ranges = [partitions] if partitions else []
    rows = (pairs.select(F.col(key), F.col(order_by).alias("_o"),
                         F.col(value).cast("string").alias("_v"))
            .repartitionByRange(*ranges, key, "_o")
            .withColumn("_slice", F.spark_partition_id()))
    item = F.struct(F.col("_o"), F.col("_v"))
    slices = (rows.groupBy(key, "_slice")
              .agg(F.min("_o").alias("_first"),
                   F.sort_array(F.collect_list(F.when(F.col("_v").isNotNull(), item))).alias("_items"))
              .select(key, "_first",
                      F.array_join(F.transform("_items", lambda s: s["_v"]), "").alias("_text")))
    ordered = F.sort_array(F.collect_list(F.struct(F.col("_first"), F.col("_text"))))
    return (slices.groupBy(key)
            .agg(F.array_join(F.transform(ordered, lambda s: s["_text"]), "").alias(out)))


def sort_by_key(rows: DataFrame, key: str = "key", tie: str | None = None) -> DataFrame:
    """Global ascending sort by key, duplicates kept.

    The sort is range-partitioned.  Equal keys may come in any order, so the column
    ``tie``, best one that is unique, breaks ties and is then dropped: a key holding a
    large share of the rows spreads over several range partitions.  Without it a hash
    of the whole row does so, as far as a key's rows differ.
    """
    last = F.col(tie) if tie else F.xxhash64(*rows.columns)
    ordered = rows.orderBy(F.col(key).asc_nulls_first(), last)
    return ordered.drop(tie) if tie else ordered


def first_rows(df: DataFrame, n: int, order_by: list[str] | None = None,
               rank: str = "rn") -> DataFrame:
    """The first ``n`` rows by ``order_by`` with their rank 1..n.

    Planned as a per-partition top-n and one merge of n rows per partition;
    only those n rows reach the single ranking task.  Without ``order_by``
    any ``n`` rows are returned, unranked, as a quick look at a table.
    """
    if not order_by:
        return df.limit(n)
    top = df.orderBy(*order_by).limit(n)
    ranked = top.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    return ranked.select(rank, *[c for c in df.columns])


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    counted = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
               for name, df in tables.items()]
    result = counted[0]
    for other in counted[1:]:
        result = result.unionByName(other)
    return result
