"""Regional consumer-spending jobs: spending groups, totals and cluster labels.

The market table has, for each of twenty spending categories nn = 01..20,
``CSPnn_MIO`` (spending in millions) beside population and household counts.
"""

from __future__ import annotations

from bisect import bisect_left
from decimal import Decimal, localcontext
from functools import reduce
from itertools import accumulate, pairwise
from operator import add, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.session import stored

# Names of the twenty spending categories, in category order 01..20.
CATEGORY_NAMES = [
    "food", "alcohol", "tobacco", "clothing", "footware", "furniture", "houseTextile",
    "houseApp", "houseUtensils", "tools", "maintenance", "medical", "electronics", "culture",
    "toys", "cultureServices", "newsPaper", "catering", "personalCare", "jewellery",
]

# Spending groups and the categories they add up, in output order.  Food
# (category 01) belongs to no group.
SPEND_GROUPS = {
    "AlcTob": [2, 3],
    "CloFoot": [4, 5],
    "HHProducts": [6, 7, 8, 9, 10, 11],
    "medical": [12],
    "electronics": [13],
    "recreationalServices": [14, 15, 16],
    "newsPaper": [17],
    "catering": [18],
    "personalCare": [19],
    "jewellery": [20],
}

# Order in which the extract appends the groups' cluster ids.
LABEL_ORDER = ["AlcTob", "catering", "CloFoot", "electronics", "HHProducts", "jewellery",
               "medical", "recreationalServices", "personalCare", "newsPaper"]


def spend_col(nn: int) -> str:
    return f"CSP{nn:02d}_MIO"


def rename_market_columns(market: DataFrame) -> DataFrame:
    """``HH_T`` as ``totalHHH`` and each ``CSPnn_MIO`` under its category name."""
    renames = {"HH_T": "totalHHH"}
    renames.update({spend_col(i + 1): name for i, name in enumerate(CATEGORY_NAMES)})
    return market.withColumnsRenamed(renames)


def spend_groups(market: DataFrame) -> DataFrame:
    """ADMINCODE, NAME, totalHHH, MALE, FEMALE and the ten group sums.

    Works on the renamed columns; a null term makes its sum null.
    """
    named = rename_market_columns(market)
    groups = [reduce(add, [F.col(CATEGORY_NAMES[nn - 1]) for nn in cats]).alias(g)
              for g, cats in SPEND_GROUPS.items()]
    return named.select("ADMINCODE", "NAME", "totalHHH", "MALE", "FEMALE", *groups)


def total_spend(market: DataFrame, precision: int = 30, scale: int = 10) -> DataFrame:
    """ADMINCODE, Name and totalexep, all twenty categories rounded to cents.

    The sum runs in decimals, so halves round away from zero as written and
    no binary rounding creeps in; a null term makes the total null.
    """
    dec = f"decimal({precision},{scale})"
    terms = [F.col(spend_col(nn)).cast(dec) for nn in range(1, 21)]
    # Each sum goes back to the terms' type, or Spark would give up decimal places.
    total = F.round(reduce(lambda a, b: (a + b).cast(dec), terms), 2).cast("double")
    return market.select("ADMINCODE", F.col("NAME").alias("Name"), total.alias("totalexep"))


def group_spend_per_head(market: DataFrame) -> DataFrame:
    """One row per region and group: spend = group millions * 1e6 / P_T.

    Null when a term is null or the population is 0.
    """
    def per_head(cats: list[int]) -> Column:
        total = reduce(add, [F.col(spend_col(nn)) for nn in cats])
        return F.when(F.col("P_T") != 0, total * F.lit(1_000_000.0) / F.col("P_T"))

    rows = F.array(*[F.struct(F.lit(g).alias("group_name"), per_head(cats).alias("spend"))
                     for g, cats in SPEND_GROUPS.items()])
    return market.select("ADMINCODE", F.explode(rows).alias("_g")).select(
        "ADMINCODE", "_g.group_name", "_g.spend")


def nearest_centroid_labels(market: DataFrame, labels: DataFrame) -> DataFrame:
    """Cluster ids for regions without a label in a group, by nearest centroid.

    A centroid is the mean per-head spend of a group's labelled regions in a
    cluster (each label row counts once).  Ties go to the smaller cluster id.
    """
    spends = group_spend_per_head(market).where(F.col("spend").isNotNull())
    label_rows = labels.select("ADMINCODE", "group_name", "cluster_id")
    centroids = (label_rows.join(spends, ["ADMINCODE", "group_name"])
                 .groupBy("group_name", "cluster_id").agg(F.avg("spend").alias("centre")))
    unlabeled = spends.join(label_rows, ["ADMINCODE", "group_name"], "left_anti")
    pairs = unlabeled.join(centroids, "group_name")
    best = F.min(F.struct(F.abs(F.col("spend") - F.col("centre")).alias("d"),
                          F.col("cluster_id").alias("c")))
    return (pairs.groupBy("ADMINCODE", "group_name").agg(best.alias("_b"))
            .select("ADMINCODE", "group_name", F.col("_b.c").cast("int").alias("cluster_id")))


def segment_profile(market: DataFrame, labels: DataFrame) -> DataFrame:
    """Regions, population, households and spending per head of every cluster.

    Unlabelled regions join their nearest centroid's cluster first; a region with two
    clusters in a group counts in both.  Spending per head covers the regions where both
    the spending and the population are known.
    """
    every = (labels.where(F.col("group_name").isin(*SPEND_GROUPS))
             .select("ADMINCODE", "group_name", "cluster_id").distinct()
             .unionByName(nearest_centroid_labels(market, labels)))
    sums = F.array(*(F.struct(F.lit(g).alias("group_name"), F.col(g).alias("spend"))
                     for g in SPEND_GROUPS))
    regions = (spend_groups(market).select("ADMINCODE", F.inline(sums))
               .join(market.select("ADMINCODE", "P_T", "HH_T"), "ADMINCODE"))
    known = F.col("spend").isNotNull() & F.col("P_T").isNotNull()
    people = F.sum(F.when(known, F.col("P_T")))
    return (every.join(regions, ["ADMINCODE", "group_name"]).groupBy("group_name", "cluster_id")
            .agg(F.count("*").alias("regions"), F.sum("P_T").alias("population"),
                 F.sum("HH_T").alias("households"),
                 F.when(people != 0, 1_000_000 * F.sum(F.when(known, F.col("spend"))) / people)
                 .alias("spend_per_head")))


class _Span(NamedTuple):
    """The spends of one group between two of its values, summed up."""

    group_name: str
    low: Decimal
    high: Decimal
    regions: int
    total: Decimal


def _split_spans(spends: DataFrame, spans: list[_Span], parts: int) -> list[_Span]:
    """Sum up the spends of every span in up to ``parts`` + 1 shorter ones of equal width."""
    def inside(span: _Span) -> Column:
        return (F.col("group_name") == span.group_name) & F.col("spend").between(span.low, span.high)

    def part(span: _Span) -> Column:
        low, high = float(span.low), float(span.high)
        share = (F.col("spend").cast("double") - low) / ((high - low) or 1.0)
        return F.struct(F.lit(span.low).alias("span"), F.floor(share * parts).alias("part"))

    return [_Span(r.group_name, r.low, r.high, r.regions, r.total) for r in (
        spends.where(reduce(or_, map(inside, spans)))
        .groupBy("group_name", F.coalesce(*(F.when(inside(s), part(s)) for s in spans)).alias("part"))
        .agg(F.min("spend").alias("low"), F.max("spend").alias("high"),
             F.count("*").alias("regions"), F.sum("spend").alias("total")).collect())]


def _nearest(centres: list[float], value: Decimal) -> int:
    return min(range(len(centres)), key=lambda i: (abs(float(value) - centres[i]), i))


def _settle_centres(spans: list[_Span], centres: list[float]) -> tuple[list[float], list[_Span]]:
    """Move the centres of one group until they stay, or until spans between two centres
    need splitting; returns the centres and those spans.

    ``spans`` are in order.  Running sums over them give the mean between any two places, so
    a round only looks up where the nearest centre changes.
    """
    regions = list(accumulate((s.regions for s in spans), initial=0))
    with localcontext(prec=76):
        totals = list(accumulate((s.total for s in spans), initial=Decimal(0)))
        while True:
            ends = [bisect_left(spans, i + 1, key=lambda s: _nearest(centres, s.low))
                    for i in range(len(centres))]
            torn = {end - 1 for end in ends if end and
                    _nearest(centres, spans[end - 1].low) != _nearest(centres, spans[end - 1].high)}
            if torn:
                return centres, [spans[i] for i in torn]
            moved = sorted({float(totals[b] - totals[a]) / (regions[b] - regions[a])
                            for a, b in pairwise([0, *ends]) if a < b})
            if moved == centres:
                return centres, []
            centres = moved


def kmeans_labels(market: DataFrame, k: int = 6, parts: int = 4096) -> DataFrame:
    """Cluster regions by per-head spend within each group (1-D k-means).

    Centres start at the group's spend quantiles (i + 0.5) / k, then assignment and
    re-centring alternate until no centre moves.  The spends are stored in order and
    summed up once in ``parts`` spans a group.  A span whose ends have the same nearest centre
    moves as a whole; only a span between two centres, of which a group has at most k - 1,
    is read again and split.  So most rounds read no data, and the means are exact.
    Clusters are numbered from 0 by increasing centre; a value between two centres
    goes to the lower; regions without a finite spend have no cluster.  Returns ADMINCODE, group_name, cluster_id, NAME, MALE, FEMALE,
    the layout of the label tables.
    """
    # Exact decimals, so that a mean does not depend on the order of its terms.
    spends = stored(group_spend_per_head(market)
                    .withColumn("spend", F.col("spend").try_cast("decimal(28,6)"))
                    .where(F.col("spend").isNotNull())
                    .repartitionByRange("group_name", "spend")
                    .sortWithinPartitions("group_name", "spend"), "spends")
    probs = [(i + 0.5) / k for i in range(k)]
    start = spends.groupBy("group_name").agg(
        F.percentile_approx(F.col("spend").cast("double"), probs, 10_000).alias("centres"),
        F.min("spend").alias("low"), F.max("spend").alias("high"),
        F.count("*").alias("regions"), F.sum("spend").alias("total")).collect()
    centres = {r.group_name: sorted(set(r.centres)) for r in start}
    spans = {r.group_name: [] for r in start}
    torn = [_Span(r.group_name, r.low, r.high, r.regions, r.total) for r in start]
    while torn:
        changed = {s.group_name for s in torn}
        known = set(torn)
        for s in _split_spans(spends, torn, parts):
            spans[s.group_name].append(s)
        torn = []
        for group in changed:
            spans[group] = sorted(s for s in spans[group] if s not in known)
            centres[group], more = _settle_centres(spans[group], centres[group])
            torn += more

    def cluster() -> Column:
        # At most k centres for each of the ten groups.
        own = F.element_at(F.create_map(*(x for group, values in centres.items() for x in (
            F.lit(group), F.array(*map(F.lit, values))))), F.col("group_name"))
        return F.array_min(F.transform(own, lambda c, i: F.struct(
            F.abs(F.col("spend").cast("double") - c).alias("far"), i.alias("i"))))["i"]

    people = market.select("ADMINCODE", "NAME", "MALE", "FEMALE")
    return (spends.select("ADMINCODE", "group_name", (cluster() if centres else F.lit(None))
                          .cast("int").alias("cluster_id"))
            .join(people, "ADMINCODE"))


def attach_cluster_labels(market: DataFrame, labels: DataFrame) -> DataFrame:
    """The market table with one ``<group>clusterId`` column per group.

    Like chained inner joins on ADMINCODE: a region without a label in some
    group is dropped, and a group with two labels doubles the region's rows.
    The labels are pivoted per region first, so the market table is joined
    once instead of ten times.
    """
    per_group = (labels.groupBy("ADMINCODE")
                 .pivot("group_name", LABEL_ORDER)
                 .agg(F.collect_list("cluster_id")))
    out = market.join(per_group, "ADMINCODE")
    for g in LABEL_ORDER:
        out = out.withColumn(f"{g}clusterId", F.explode(F.col(g)))
    return out.drop(*LABEL_ORDER)
