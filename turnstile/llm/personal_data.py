"""Finds personal data by its form, and learns from its surroundings what else is personal.

Addresses, card and phone numbers in their usual forms are the seeds. The words before
them are patterns ("call me on ___"). A pattern is trusted by the share of all its places
in the texts that hold known personal data. Trusted patterns then mark strings in other
forms that stand in the same places ("call me on 555 0134"), these mark further patterns,
and so on for some rounds. Patterns, strings and their links form a graph of small tables;
everything is a column expression or a join, so no text leaves Spark's own engine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.session import materialize

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and the look behind a start give the leftmost longest matches in
# one pass, also in very long runs of characters that could begin an address.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+"
_CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Parts of at most 255, with any number of leading zeros.
_SMALL_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
#: Strings in a looser form: written-out or incomplete addresses, groups of hexadecimal
#: digits, and numbers of seven digits or more.
_LOOSE = (
    r"(?<![^\s(<\[\"'])[^\s@(<\[\"']{1,64}+(?:\x20?[\[({]at[\])}]\x20?|@|\x20at\x20(?=[\w-]{1,63}\x20dot\x20))[\w-]++(?:(?:\.|\x20?[\[({]dot[\])}]\x20?|\x20dot\x20)[\w-]++)*+"
    r"|(?<![0-9A-Fa-f:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){3,7}+"
    r"|(?<![\w+])[+(]{0,2}+[0-9](?:[\x20().:/_-]{0,2}+[0-9]){6,}+"
)
#: What every match of a form holds. Most texts lack it, and looking for it costs far less than
#: trying the form at every character.
_HINTS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "loose": r"@|[\[({]at[\])}]|\x20dot\x20|(?::[0-9A-Fa-f]{0,4}+){3}|[0-9](?:[\x20().:/_-]{0,2}+[0-9]){6}",
}
#: Words of a pattern, and characters before a string in which they are looked for.
_WORD, REACH = r"\p{L}+", 200
#: Share of a pattern's places that must hold known personal data before it is trusted, the
#: different strings that must show it, and how often trust is passed on.
TRUST, SUPPORT, ROUNDS = 0.5, 3, 3
#: Patterns sent to every executor at most (8 bytes each); more are joined by a shuffle.
BROADCAST_PATTERNS = 1_000_000
#: Matches placed at a time.
_BLOCK = 256


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def value(place: Column) -> Column:
        digit = digits.substr(F.length(digits) - place, F.lit(1)).cast("int")
        return F.when(place % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, place: total + value(place)) % 10 == 0


def _length_within(digits: Column, least: int, most: int) -> Column:
    return F.length(digits).between(least, most)


_FORMS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (_EMAIL, lambda found: F.lit(True)),
    "ip": (_IP, lambda found: found.rlike(_SMALL_PARTS)),
    "card": (_CARD, lambda found: F.when(_length_within(_digits(found), 16, 19), _luhn(_digits(found))).otherwise(False)),
    "phone": (_PHONE, lambda found: _length_within(_digits(found), 8, 15)),
}


def _running(sizes: Column) -> Column:
    """Running totals of an array of numbers, in blocks, so that its length costs no more
    than in proportion."""

    def totals(values: Column, item: Callable[[Column], Column]) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<long>").alias("all"))

        def add(state: Column, value: Column) -> Column:
            total = state["sum"] + item(value)
            return F.struct(total.alias("sum"), F.array_append(state["all"], total).alias("all"))

        return F.aggregate(values, start, add, lambda state: state["all"])

    starts = F.when(F.size(sizes) > 0, F.sequence(F.lit(1), F.size(sizes), F.lit(_BLOCK))).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda at: totals(F.slice(sizes, at, F.lit(_BLOCK)), lambda value: value))
    ends = F.transform(blocks, lambda block: F.element_at(block, -1))
    before = F.concat(F.array(F.lit(0).cast("long")), totals(ends, lambda value: value))
    return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), lambda b, past: F.transform(b, lambda x: x + past)))


def _matches(docs: DataFrame) -> DataFrame:
    """``docs`` without their text, with an array of matches for each kind and one of loose
    forms: ``start``, ``end``, what was ``found`` and the text ``before`` it."""
    forms = {kind: form for kind, (form, _) in _FORMS.items()} | {"loose": _LOOSE}
    kept = [c for c in docs.columns if c != "text"]
    none = F.array().cast("array<string>")

    def found(kind: str, form: str) -> Column:
        every = F.regexp_extract_all("text", F.lit(form), F.lit(0))
        return F.when(F.col("text").rlike(_HINTS[kind]), every).otherwise(none) if kind in _HINTS else every

    rows = docs.select("*", *[found(kind, form).alias(kind) for kind, form in forms.items()])
    # The gaps before the matches; texts without a match need none.
    gaps = {k: F.when(F.size(k) > 0, F.slice(F.split("text", form, -1), F.lit(1), F.size(k))).otherwise(none) for k, form in forms.items()}
    # Each step reads the columns of the one before several times, so Spark computes them once.
    rows = rows.select(*kept, *forms, *[gap.alias(f"{k}_gap") for k, gap in gaps.items()])
    sizes = {k: F.zip_with(k, f"{k}_gap", lambda hit, gap: (F.length(hit) + F.length(gap)).cast("long")) for k in forms}
    rows = rows.select("*", *[size.alias(f"{k}_size") for k, size in sizes.items()])
    rows = rows.select("*", *[_running(F.col(f"{k}_size")).alias(f"{k}_end") for k in forms])

    def placed(match: Column, end: Column) -> Column:
        start, before = end - F.length(match["found"]), F.right(match["gap"], F.lit(REACH))
        return F.struct(start.alias("start"), end.alias("end"), match["found"].alias("found"), before.alias("before"))

    both = {k: F.zip_with(k, f"{k}_gap", lambda hit, gap: F.struct(hit.alias("found"), gap.alias("gap"))) for k in forms}
    return rows.select(*kept, *[F.zip_with(both[k], f"{k}_end", placed).alias(k) for k in forms])


def _entity(found: Column) -> Column:
    """One value for all ways to write a number, or an address in any case."""
    return F.xxhash64(F.when(found.rlike(r"[A-Za-z@]|:.*:"), F.lower(found)).otherwise(_digits(found)))


def _patterns(words: Column) -> Column:
    """The last word, and the last two, as hashes."""
    last, pair = F.get(words, F.size(words) - 1), F.slice(words, F.greatest(F.size(words) - 1, F.lit(1)), F.lit(2))
    return F.filter(F.array(F.xxhash64(last), F.when(F.size(words) > 1, F.xxhash64(F.get(pair, F.lit(0)), last))), lambda x: x.isNotNull() & last.isNotNull())


def _possible_kinds(found: Column) -> Column:
    """The kinds (by place in ``KINDS``) that a string in a loose form could be."""
    digits = F.length(_digits(found))
    return (
        F.when(found.rlike(r"@|[\[({]at[\])}]| at "), F.array(F.lit(0)))
        .when(found.rlike(r"^[0-9A-Fa-f]*(:[0-9A-Fa-f]*){3,7}$"), F.array(F.lit(1)))
        .otherwise(F.filter(F.array(F.when(digits.between(12, 19), 2), F.when(digits.between(7, 15), 3)), lambda k: k.isNotNull()))
    )


def _mentions(rows: DataFrame) -> DataFrame:
    """One row for every seed, and for every kind that a string in a loose form could be
    unless it overlaps a seed: ``row``, ``kind``, ``start``, ``end``, ``entity``,
    ``patterns`` and whether it is a ``seed``."""
    spans = rows.select("row", F.explode("seen").alias("m")).select("row", "m.*")
    past = Window.partitionBy("row").orderBy("start")
    ahead = Window.partitionBy("row").orderBy(F.desc("start"))
    clear = (F.coalesce(F.max(F.when(F.col("seed"), F.col("end"))).over(past), F.lit(0)) <= F.col("start")) & (
        F.coalesce(F.min(F.when(F.col("seed"), F.col("start"))).over(ahead), F.col("end")) >= F.col("end")
    )
    return spans.withColumn("clear", clear).where("seed or clear").drop("clear").withColumn("kind", F.explode("kinds")).drop("kinds")


def _places(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each of the ``patterns`` stands anywhere in the texts."""
    words = docs.select(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)).alias("words"))
    pairs = words.select(F.explode(F.zip_with("words", F.concat(F.array(F.lit(None).cast("string")), "words"), lambda w, p: F.struct(w.alias("w"), p.alias("p")))).alias("x"))
    both = F.array(F.xxhash64("x.w"), F.when(F.col("x.p").isNotNull(), F.xxhash64("x.p", "x.w")))
    every = pairs.where("x.w is not null").select(F.explode(both).alias("pattern"))
    if patterns.count() <= BROADCAST_PATTERNS:
        every = every.join(F.broadcast(patterns), "pattern", "left_semi")
    return every.groupBy("pattern").agg(F.count("*").alias("places")).join(patterns, "pattern", "left_semi")


def _trusted(docs: DataFrame, mentions: DataFrame) -> DataFrame:
    """``kind``, ``entity`` and ``score`` of all strings known or learned to be personal."""
    seeds = mentions.where("seed").select("kind", "entity").distinct().withColumn("score", F.lit(1.0))
    edges = (
        mentions.select("kind", "entity", F.explode("patterns").alias("pattern"))
        .groupBy("pattern", "kind", "entity")
        .agg(F.count("*").alias("n"))
    )
    edges = materialize(edges)
    held = edges.groupBy("pattern", "kind").agg(F.sum("n").alias("held"), F.count("*").alias("entities")).where(f"entities >= {SUPPORT}")
    held = materialize(held)
    places = _places(docs, materialize(held.select("pattern").distinct()))
    # A pattern that mostly stands before other things can't become trusted.
    open_patterns = materialize(held.join(places, "pattern").where(F.col("held") >= TRUST * F.col("places")).select("pattern", "kind", "places"))
    links = materialize(edges.join(open_patterns, ["pattern", "kind"]))
    scores = materialize(seeds)
    for _ in range(ROUNDS):
        known = links.join(scores, ["kind", "entity"])
        trust = F.sum(F.col("n") * F.col("score")) / F.first("places")
        trusted = known.groupBy("pattern", "kind").agg(trust.alias("trust"), F.count("*").alias("shown")).where(f"trust >= {TRUST} and shown >= {SUPPORT}")
        # Patterns count as independent witnesses.
        doubt = F.exp(F.sum(F.log1p(-F.least("trust", F.lit(0.999999)))))
        learned = links.join(trusted, ["pattern", "kind"]).groupBy("kind", "entity").agg((1 - doubt).alias("score"))
        scores = materialize(seeds.unionByName(learned).groupBy("kind", "entity").agg(F.max("score").alias("score")))
    return scores


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    lines = F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(lines, ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the number of addresses, cards and phones in their
    usual forms (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), their places as ``base``,
    and as ``spans`` these together with what their surroundings revealed. Places are listed
    as ``kind:start:end`` in code points, by kind, then start.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or empty text
    holds nothing. Repeated rows keep a row each, ids may be null, and texts may have any
    length. Copies of a text count as one witness for a pattern, because a pattern needs
    different strings. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = _matches(docs.withColumn("row", F.monotonically_increasing_id()))
    rows = rows.select("row", "doc_id", "loose", *[F.filter(kind, lambda m: ok(m["found"])).alias(kind) for kind, (_, ok) in _FORMS.items()])

    def span(m: Column, kind: int) -> Column:
        return F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))

    def mention(m: Column, kinds: Column, seed: bool) -> Column:
        words = F.regexp_extract_all(F.lower(m["before"]), F.lit(_WORD), F.lit(0))
        # Bound to a name of their own, the words are looked for once.
        patterns = F.flatten(F.transform(F.array(words), _patterns))
        return F.struct(
            m["start"].alias("start"), m["end"].alias("end"), _entity(m["found"]).alias("entity"),
            patterns.alias("patterns"), kinds.alias("kinds"), F.lit(seed).alias("seed"),
        )

    base = F.concat(*[F.transform(kind, lambda m: span(m, i)) for i, kind in enumerate(KINDS)])
    seen = F.concat(
        *[F.transform(kind, lambda m: mention(m, F.array(F.lit(i)), True)) for i, kind in enumerate(KINDS)],
        F.transform("loose", lambda m: mention(m, _possible_kinds(m["found"]), False)),
    )
    rows = materialize(rows.select("row", "doc_id", base.alias("base"), seen.alias("seen")))
    mentions = materialize(_mentions(rows))
    found = mentions.where("not seed").join(_trusted(docs, mentions).where(f"score >= {TRUST}"), ["kind", "entity"])
    best = found.groupBy("row", "start", "end").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind"))
    added = best.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    rows = rows.drop("seen").join(added, "row", "left")
    counts = [F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    every = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added"))
    return rows.select("doc_id", *counts, _listed(F.col("base")).alias("base"), _listed(every).alias("spans"))
