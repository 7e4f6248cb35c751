"""Personal data in texts: fixed formats, then identifiers learned from their contexts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeflow.llm.tables import materialize

# Formats by kind, in output order.  The look-behinds and possessive repeats keep
# matching linear on very long runs of characters; \G lets a match begin where the
# last one ended.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
         r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
IP_PARTS = r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}$"

# Words with a digit that could be an identifier: six characters or more.
TOKEN = r"(?<![0-9A-Za-z@._%-])(?=[A-Za-z@._%-]*+[0-9])[0-9A-Za-z@._%-]{6,}+"

# A context pattern is trusted from this many different seeds and this share of seeds.
MIN_SEEDS = 3
MIN_SCORE = 0.8


def _pieces(kind: str, text: Column, pattern: str, may_match: Column) -> Column:
    """The text cut at the matches of a pattern: length and last characters of each
    gap, and the match after it."""
    gaps = F.split(text, pattern)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    cut = F.transform(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.char_length(x["gap"]).alias("gap"),
        F.right(x["gap"], F.lit(40)).alias("before"), x["hit"].alias("hit")))
    return F.when(may_match, cut).otherwise(F.filter(cut, lambda x: F.lit(False)))


def _luhn(digits: Column) -> Column:
    """True where the digits' check sum is a multiple of ten."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int"))
        .otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: Column, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    size = F.char_length(digits)
    return (F.when(kind == "email", True)
            .when(kind == "ip", hit.rlike(IP_PARTS))
            .when(kind == "card", size.between(14, 19) & _luhn(digits))
            .when(kind == "phone", size.between(10, 15))
            .otherwise(True))


def _pattern(before: Column, hit: Column) -> Column:
    """The word before a token and the token's shape: letters as a, digits as 0."""
    word = F.regexp_extract(before, r"([^\s]{1,30})\s*$", 1)
    shape = F.regexp_replace(F.regexp_replace(hit, "[A-Za-z]+", "a"), "[0-9]", "0")
    return F.concat_ws(" ", F.regexp_replace(F.lower(word), "[0-9]", "0"), shape)


def trusted_patterns(tokens: DataFrame) -> DataFrame:
    """Context patterns that introduce one kind of identifier, scored by bootstrapping.

    ``tokens`` has ``pattern``, ``token`` and ``kind`` (null unless the token lies in a
    span of a fixed format).  Patterns and tokens form a graph.  In each round a
    pattern's score for a kind is the share of its tokens known to be of that kind;
    the tokens of trusted patterns become known for the next round.  Rounds go on until one
    trusts no new pattern.
    """
    graph = materialize(tokens.where(~F.col("pattern").startswith(" "))
                        .groupBy("pattern", "token").agg(F.max("kind").alias("kind")),
                        "pattern-graph")
    known = graph.where("kind is not null").groupBy("token").agg(F.max("kind").alias("known"))
    totals = materialize(graph.groupBy("pattern").agg(F.count("*").alias("total")), "pattern-sizes")
    trusted = totals.select("pattern", F.lit("").alias("learned")).limit(0)
    while True:
        new = materialize(
            graph.join(known, "token").groupBy("pattern", F.col("known").alias("learned"))
            .agg(F.count("*").alias("seeds")).where(F.col("seeds") >= MIN_SEEDS)
            .join(totals, "pattern").where(F.col("seeds") >= MIN_SCORE * F.col("total"))
            .join(trusted, "pattern", "left_anti").select("pattern", "learned"), "new-patterns")
        if new.isEmpty():
            return trusted
        trusted = materialize(trusted.unionByName(new), "patterns")
        known = (graph.join(trusted, "pattern")
                 .select("token", F.coalesce("kind", "learned").alias("known"))
                 .unionByName(graph.where("kind is not null")
                              .select("token", F.col("kind").alias("known")))
                 .groupBy("token").agg(F.max("known").alias("known")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text of ``docs`` (``doc_id``, ``text``).

    E-mail and IP addresses, payment cards and phone numbers are found by format,
    leftmost and without overlap within a kind; a match that fails its check (address
    parts, digit count, check sum) is dropped.  These spans are the seeds: the words
    before them and their shapes form patterns, and patterns that nearly always
    introduce one kind (see :func:`trusted_patterns`) find further identifiers that no
    fixed format covers.

    Returns ``doc_id``, ``base`` and ``spans``: arrays of (start, rank, kind, end),
    sorted, in characters with the end exclusive; ``spans`` has the learned ones too.
    One row per input row, repeated and null ids included; null and empty texts have
    empty arrays.  Other columns are ignored.
    """
    text = F.col("text")
    digit = text.rlike("[0-9]")
    end = F.array(F.struct(F.lit("end").alias("kind"), F.lit(0).alias("i"), F.lit(0).alias("gap"),
                           F.lit("").alias("before"), F.lit("").alias("hit")))
    cut = F.concat(
        _pieces("email", text, EMAIL, text.contains("@")),
        _pieces("ip", text, IP, digit & text.rlike(r"[0-9]\.[0-9]")),
        _pieces("card", text, CARD, digit & text.rlike(r"[0-9](?:[ -]?[0-9]){13}")),
        _pieces("phone", text, PHONE, text.contains("+")),
        _pieces("token", text, TOKEN, digit), end)
    along = Window.partitionBy("row", "kind").orderBy("i")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    found = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                         F.coalesce(text, F.lit("")).alias("text"))
             .select("row", "doc_id", F.inline(cut))
             .withColumn("end", F.sum(F.col("gap") + F.coalesce(F.char_length("hit"), F.lit(0)))
                         .over(along).cast("long"))
             .where(F.col("hit").isNotNull() & _valid(F.col("kind"), F.col("hit")))
             .select("row", "doc_id", "kind", (F.col("end") - F.char_length("hit")).alias("start"),
                     "end", rank.alias("rank"),
                     F.when(F.col("kind") == "token", _pattern(F.col("before"), F.col("hit")))
                     .alias("pattern"),
                     F.when(F.col("kind") == "token", F.col("hit")).alias("token")))
    by_row = (found.groupBy("row", "doc_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("rank") > 0, F.struct(
            "start", "rank", "kind", "end")))).alias("base"),
        F.collect_list(F.when(F.col("kind") == "token", F.struct(
            "start", "end", "pattern", "token"))).alias("tokens")))
    by_row = materialize(by_row, "formats")

    tokens = by_row.where(F.size("tokens") > 0).select("row", "base", F.inline("tokens"))
    around = F.filter("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    tokens = tokens.select("row", "start", "end", "pattern", "token",
                           F.get(around, F.lit(0))["kind"].alias("kind"))
    patterns = trusted_patterns(tokens)
    learned = (tokens.where("kind is null").join(patterns, "pattern")
               .groupBy("row", "start", "end").agg(F.min("learned").alias("kind"))
               .withColumn("rank", rank)
               .groupBy("row").agg(F.collect_list(F.struct("start", "rank", "kind", "end"))
                                   .alias("learned")))
    return by_row.join(learned, "row", "left").select(
        "doc_id", "base", F.coalesce(F.array_sort(F.concat("base", "learned")), "base")
        .alias("spans"))
