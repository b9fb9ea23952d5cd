"""Finds the same event in the listings of two sites.

Listings are compared by calendar day and title. Listings of one day with the same set of
words form a class, so copies of a title are compared once. Classes are candidates if they
share one of their rarest words, which every pair that is similar enough does.

Listings are then matched one to one, most similar first. Copies within a class are used in
order of their url on both sides, so only the first unused listing of a class competes, and a
class that prefers one other class that prefers it back is matched with it as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.session import materialize

#: A word of a title: a run of letters and digits of any script.
WORD = r"[\p{L}\p{Nd}]+"


def title_words(title: Column) -> Column:
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(WORD), F.lit(0))))


def _similar_classes(classes: DataFrame, least: float) -> DataFrame:
    """``(left, right, similarity)`` of the classes of one day whose words overlap enough."""
    words = classes.select("side", "class", "day", F.size("words").alias("n"), F.explode("words").alias("word"))
    often = F.count("*").over(Window.partitionBy("day", "word"))
    rarest = Window.partitionBy("class", "side").orderBy("often", "word")
    words = words.withColumn("often", often).withColumn("place", F.row_number().over(rarest))
    # The two sets share at least ceil(least * n) words, so one is among the first of both.
    words = words.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1)
    sides = [words.where(F.col("side") == i).select("day", "word", F.col("class").alias(name)) for i, name in enumerate(("left", "right"))]
    pairs = sides[0].join(sides[1], ["day", "word"]).select("left", "right").distinct()
    for i, name in enumerate(("left", "right")):
        side = classes.where(F.col("side") == i)
        pairs = pairs.join(side.select(F.col("class").alias(name), F.col("words").alias(f"{name}_words")), name)
    both = F.size(F.array_intersect("left_words", "right_words"))
    pairs = pairs.select("left", "right", (both / F.size(F.array_union("left_words", "right_words"))).alias("similarity"))
    return pairs.where(F.col("similarity") >= least)


def match_listings(left: DataFrame, right: DataFrame, least: float = 0.8) -> DataFrame:
    """``(left_url, right_url, similarity)`` of the listings that show the same event.

    Both tables have one row per ``url`` with ``title`` and ``event_date``. Candidates fall on
    the same day, and the words in both titles are at least ``least`` of the words in either.
    They are accepted from the most similar down, ties by left, then right url, each listing
    once. Listings without words or a date match nothing.
    """
    sides = [
        side.select(F.lit(i).alias("side"), "url", F.to_date("event_date").alias("day"), title_words(F.col("title")).alias("words"))
        for i, side in enumerate((left, right))
    ]
    rows = sides[0].unionByName(sides[1]).where("day is not null and size(words) > 0")
    rows = materialize(rows.withColumn("class", F.md5(F.concat_ws(" ", F.col("day").cast("string"), "words").cast("binary"))))
    classes = rows.select("side", "class", "day", "words").dropDuplicates(["side", "class"])
    pairs = materialize(_similar_classes(classes, least))
    free, matched = rows.select("side", "class", "url"), None
    while True:
        place = F.row_number().over(Window.partitionBy("side", "class").orderBy("url"))
        live = pairs.select(F.lit(0).alias("side"), F.col("left").alias("class")).union(pairs.select(F.lit(1), F.col("right")))
        free = materialize(free.join(live, ["side", "class"], "left_semi").withColumn("place", place))
        first = free.where("place = 1")
        for i, name in enumerate(("left", "right")):
            heads = first.where(F.col("side") == i).select(F.col("class").alias(name), F.col("url").alias(f"{name}_url"))
            pairs = pairs.join(heads, name)
        # The pair that each class would take first, and how many are equally similar.
        ranked = pairs
        for name, other in (("left", "right"), ("right", "left")):
            best = F.rank().over(Window.partitionBy(name).orderBy(F.desc("similarity")))
            chosen = F.row_number().over(Window.partitionBy(name).orderBy(F.desc("similarity"), f"{other}_url"))
            ranked = ranked.withColumn(f"{name}_best", best).withColumn(f"{name}_first", chosen)
        for name in ("left", "right"):
            ranked = ranked.withColumn(f"{name}_ties", F.count_if(F.col(f"{name}_best") == 1).over(Window.partitionBy(name)))
        taken = materialize(
            ranked.where("left_first = 1 and right_first = 1").select(
                "left", "right", "similarity", ((F.col("left_ties") == 1) & (F.col("right_ties") == 1)).alias("whole")
            )
        )
        if taken.isEmpty():
            break
        pairs = pairs.drop("left_url", "right_url")
        in_order = [free.where(F.col("side") == i).select(F.col("class").alias(name), "place", F.col("url").alias(f"{name}_url")) for i, name in enumerate(("left", "right"))]
        found = taken.join(in_order[0], "left").join(in_order[1], ["right", "place"]).where("whole or place = 1")
        found = materialize(found.select("left_url", "right_url", "similarity"))
        matched = found if matched is None else matched.unionByName(found)
        used = found.select(F.lit(0).alias("side"), F.col("left_url").alias("url")).union(found.select(F.lit(1), F.col("right_url")))
        free = free.drop("place").join(used, ["side", "url"], "left_anti")
        pairs = materialize(pairs)
    if matched is None:
        return rows.select(F.col("url").alias("left_url"), F.col("url").alias("right_url"), F.lit(0.0).alias("similarity")).limit(0)
    return matched
