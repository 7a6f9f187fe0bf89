"""Finds companies listed under several tickers by the likeness of their names.

Two names are alike if they share most of their fragments, runs of three
characters. Comparing all names with each other would grow with the square of
their number, so names are filed under keys of which alike names must share
one, and are compared only where they meet.

If at most d fragments differ between two names and all fragments are dealt
into d + 1 parts, one part is the same in both. A part holds several fragments,
so names seldom meet by chance, even if all are made of the same few words.
Where names may differ in much, parts would be nearly empty; such names must
share one of their rarest fragments instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.joins import join_groups
from fundlens.sources.store import materialize

FRAGMENT = 3


def plain_name(name: str) -> Column:
    """The name in lower case, with single spaces between its words and none around it."""
    return F.btrim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def fragments(name: str) -> Column:
    """The distinct runs of three characters of a name, or the whole of a shorter one."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(name) - (FRAGMENT - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.col(name).substr(at, F.lit(FRAGMENT))))


def _filed_by_parts(cut: DataFrame, threshold: float) -> DataFrame:
    """A row for each ``key`` of a name: per size that an alike name can have, one for each part of the fragments."""
    size, slack = F.size("own"), F.lit(1e-9)
    sizes = F.sequence(F.ceil(size * F.lit(threshold) - slack), F.floor(size / F.lit(threshold) + slack))
    other = cut.select("plain", "marks", F.sort_array("own").alias("own"), F.explode(sizes).alias("other"))
    differing = F.floor((size + F.col("other")) * F.lit((1 - threshold) / (1 + threshold)) + slack)
    dealt = other.withColumn("parts", differing + 1).select("*", F.explode(F.sequence(F.lit(0), differing)).alias("part"))
    same_part = F.filter("own", lambda f: F.pmod(F.xxhash64(f), F.col("parts")) == F.col("part"))
    smaller, greater = F.least(size, F.col("other")), F.greatest(size, F.col("other"))
    return dealt.select("plain", "marks", size.alias("size"), F.xxhash64(smaller.cast("int"), greater.cast("int"), "part", same_part).alias("key"))


def _filed_by_rarest(cut: DataFrame, threshold: float) -> DataFrame:
    """A row for each ``key`` of a name: as many of its rarest fragments as alike names cannot all lack."""
    each = cut.select("plain", "marks", F.explode("own").alias("fragment"))
    counted = join_groups(each, each.groupBy("fragment").agg(F.count("*").alias("n")), ["fragment"])
    ordered = counted.groupBy("plain", "marks").agg(F.sort_array(F.collect_list(F.struct("n", "fragment"))).alias("ordered"))
    size = F.size("ordered")
    # With this many of the rarest left out of account, too few are left to be alike.
    needed = size - F.ceil(size * F.lit(threshold) - F.lit(1e-9)) + 1
    return ordered.select("plain", "marks", size.alias("size"), F.explode(F.slice("ordered.fragment", F.lit(1), needed.cast("int"))).alias("key"))


# 64 marks of a name's fragments; a mark is set if an odd number of fragments fall on it.
MARKS = "aggregate(own, 0L, (marks, f) -> marks ^ shiftleft(1L, cast(pmod(xxhash64(f), 64) as int)))"
# From this threshold on, a part holds three fragments or more on average.
PARTS_FROM = 5 / 7


def alike_names(names: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different names (``a`` < ``b``) with a ``similarity`` of ``threshold`` or more.

    ``names`` holds each ``plain`` name once. Similarity is the number of
    fragments that both have divided by the number that either has.
    """
    # Names are short but take long to cut up and compare, so the work is dealt by tasks, not by bytes.
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = names.repartition(tasks).select("plain", fragments("plain").alias("own")).withColumn("marks", F.expr(MARKS))
    filed = materialize((_filed_by_parts if threshold >= PARTS_FROM else _filed_by_rarest)(cut, threshold), "filed_names")
    a, b = (filed.select("key", *[F.col(c).alias(f"{side}_{c}") for c in ("plain", "marks", "size")]) for side in "ab")
    # Every mark that differs stands for a fragment or more that only one of the names has.
    differing = F.bit_count(F.col("a_marks").bitwiseXOR(F.col("b_marks")))
    allowed = (F.col("a_size") + F.col("b_size")) * F.lit((1 - threshold) / (1 + threshold)) + F.lit(1e-9)
    met = a.join(b, "key").where((F.col("a_plain") < F.col("b_plain")) & (differing <= allowed))
    met = met.select(F.col("a_plain").alias("a"), F.col("b_plain").alias("b")).repartition(tasks, "a", "b").distinct()
    owned = met.select("a", "b", fragments("a").alias("a_own"), fragments("b").alias("b_own"))
    shared = F.size(F.array_intersect("a_own", "b_own"))
    similarity = shared / (F.size("a_own") + F.size("b_own") - shared)
    # Stored before it is filtered, or each likeness would be worked out several times.
    return materialize(owned.select("a", "b", similarity.alias("similarity")), "met_names").where(F.col("similarity") >= threshold)


def same_issuer_listings(companies: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Pairs of tickers whose companies have nearly the same name, with the greatest ``similarity`` of their names.

    Case, extra white space and repeated rows do not matter. A ticker that was
    delivered with several names counts with each; missing and blank names
    match nothing.
    """
    listed = companies.select("ticker", plain_name("name").alias("plain")).where("ticker is not null and plain <> ''").distinct()
    several = F.count("*").over(Window.partitionBy("ticker")) > 1
    listed = materialize(listed.withColumn("several", several), "plain_names")
    names = listed.select("plain").distinct()
    pairs = alike_names(names, threshold)
    both_ways = pairs.union(pairs.select("b", "a", "similarity")).union(names.select("plain", "plain", F.lit(1.0)))
    left = listed.select("ticker", F.col("plain").alias("a"), F.col("several").alias("a_several")).join(both_ways, "a")
    right = listed.select(F.col("ticker").alias("other_ticker"), F.col("plain").alias("b"), F.col("several").alias("b_several"))
    found = left.join(right, "b").where("ticker < other_ticker")
    # Only tickers with several names can meet more than once.
    again = F.col("a_several") | F.col("b_several")
    once = found.where(~again).select("ticker", "other_ticker", "similarity")
    return once.union(found.where(again).groupBy("ticker", "other_ticker").agg(F.max("similarity").alias("similarity")))
