"""Chat formatting that can be read back.

A conversation becomes one text in which every turn stands between marks:

    [INST]text of a user[/INST]<s>text of an assistant</s><role>name↵text of any other</role>

A turn is rendered as it stands, reparsed and compared with its source. A text that holds a
mark, or comes back changed, is escaped: every mark in it, and everything that looks like
an escaped mark, gets one more backslash after its first character, and the parser takes
one away. Assistant texts are the ones a model learns from; their places are returned.

Everything is a column expression, so formatting and parsing run inside Spark's own
engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MARK = r"([\[<])(\\*)(/?(?:INST\]|s>|role>))"
_ESCAPED = r"([\[<])\\(\\*/?(?:INST\]|s>|role>))"
_TURN = r"(?s)\[INST\].*?\[/INST\]|<s>.*?</s>|<role>.*?</role>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def _body(role: Column, text: Column) -> Column:
    """What stands between the marks: other roles put their name on a line of its own."""
    name = F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    return F.when(role.isin("user", "assistant"), text).otherwise(F.concat(name, F.lit("\n"), text))


def _enclose(role: Column, body: Column) -> Column:
    return (
        F.when(role == "user", F.concat(F.lit("[INST]"), body, F.lit("[/INST]")))
        .when(role == "assistant", F.concat(F.lit("<s>"), body, F.lit("</s>")))
        .otherwise(F.concat(F.lit("<role>"), body, F.lit("</role>")))
    )


def _read_turn(turn: Column) -> Column:
    """``struct(role, text)`` of one rendered turn."""

    def inside(mark: int) -> Column:
        return unescape(turn.substr(F.lit(mark + 1), F.length(turn) - (2 * mark + 1)))

    name = F.substring_index(inside(6), "\n", 1)
    role = F.replace(F.replace(name, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
    other = inside(6).substr(F.length(name) + 2, F.length(turn))
    return F.struct(
        F.when(turn.startswith("[INST]"), "user").when(turn.startswith("<s>"), "assistant").otherwise(role).alias("role"),
        F.when(turn.startswith("[INST]"), inside(6)).when(turn.startswith("<s>"), inside(3)).otherwise(other).alias("text"),
    )


def parse_conversation(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``struct(role, text)``."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), _read_turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``n_turns`` and ``loss_spans``,
    the place (``start`` from 0, ``length``, in code points) of every assistant text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by ``turn``, nulls first, then by role and text. A null text or role
    is an empty one, repeated rows are turns of their own, and rows without a ``conv_id``
    form one conversation. An empty table gives an empty result. A turn that would not
    come back as it was stops the job.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    body = _body(F.col("role"), F.col("text"))
    rows = rows.withColumn("plain", _enclose(F.col("role"), body)).withColumn("safe", _enclose(F.col("role"), escape(body)))

    def comes_back(rendered: str) -> Column:
        turns = parse_conversation(F.col(rendered))
        return (F.size(turns) == 1) & (F.get(turns, F.lit(0)) == F.struct("role", "text"))

    rendered = (
        F.when(~body.rlike(_MARK) & comes_back("plain"), F.col("plain"))
        .when(comes_back("safe"), F.col("safe"))
        .otherwise(F.raise_error(F.lit("a turn does not survive formatting")).cast("string"))
    )
    rows = rows.select("conv_id", "turn", "role", "text", rendered.alias("rendered"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.coalesce(F.sum(F.length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("at", F.row_number().over(order)).withColumn("start", before + 3)
    loss = F.struct("at", "start", (F.length("rendered") - 7).cast("long").alias("length"))
    return rows.groupBy("conv_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("at", "rendered"))), lambda t: t["rendered"]), ""
        ).alias("formatted"),
        F.count("*").alias("n_turns"),
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("role") == "assistant", loss))),
            lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")),
        ).alias("loss_spans"),
    )


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The original assistant texts at the given places, one after another."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(formatted.substr((s["start"] + 1).cast("int"), s["length"].cast("int")))),
        "",
    )
