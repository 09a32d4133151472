"""Multi-party dialogues as chat training texts, once from every participant's point of view.

For each participant the dialogue is rendered with that speaker as the assistant and everyone else as
a named user. Only the assistant's own turns are to be learned; their places are in the mask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwise.sources.tables import table_scan

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", speaker: str = "role",
                        text: str = "text", section_turns: int = 64, context_turns: int = 16) -> DataFrame:
    """One chat text per participant and dialogue: ``(conversation, section, assistant, text, mask)``.

    ``mask`` lists ``(start, length)`` in characters of what the assistant says, each with the mark
    that ends its turn. The speaker ``system`` stays the system and gets no rendering of its own; a
    dialogue without other speakers gives no rows. Dialogues come in sections by turn number,
    ``section_turns`` numbers each, so that no text and no task grows with a dialogue's length. A section is
    rendered for those who speak in it. Later sections begin with what the system said last and the turns of
    the ``context_turns`` numbers before; the mask leaves these out, as they are learned in their own section.
    Turns with a null number come first, in the section of number 0. Exact repetitions of a turn count
    once, and other turns of the same number are ordered by speaker and text. Null and blank speakers
    are ``unknown``, null texts are empty, and turns without a conversation id are left out. Turn marks
    within a text are broken up, so that nobody can speak for others.
    """
    who = F.coalesce(F.nullif(F.trim(F.regexp_replace(F.col(speaker), r"\s+", " ")), F.lit("")), F.lit("unknown"))
    said = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"<\|im_", "<| im_")
    clean = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv"), F.col(order).cast("long").alias("nr"),
        F.regexp_replace(who, r"<\|im_", "<| im_").alias("who"), said.alias("said"))
    clean = clean.withColumn("section", F.coalesce(F.floor(F.col("nr") / section_turns), F.lit(0)))
    last = F.coalesce(F.floor((F.col("nr") + context_turns) / section_turns), F.lit(0))
    placed = clean.withColumn("place", F.explode(F.sequence("section", F.greatest("section", last))))
    columns = ["conv", "place", "nr", "who", "said", (F.col("place") > F.col("section")).alias("before")]
    # What the system said last before each section; one row per section, however long the dialogue is.
    turn = F.struct(F.col("section").alias("of"), "nr", "who", "said")
    earlier = Window.partitionBy("conv").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    system = (clean.groupBy("conv", F.col("section").alias("place")).agg(F.max(F.when(F.col("who") == "system", turn)).alias("last"))
              .withColumn("last", F.max("last").over(earlier)).where("last IS NOT NULL")
              .select("conv", "place", "last.nr", "last.who", "last.said", F.lit(True).alias("before")))
    sections = placed.select(columns).union(system).groupBy("conv", F.col("place").alias("section")).agg(
        F.sort_array(F.collect_set(F.struct("nr", "who", "said", "before"))).alias("turns")
    ).where(F.exists("turns", lambda t: ~t["before"]))
    speakers = clean.where("who != 'system'").select("conv", "section", F.col("who").alias("assistant")).distinct()

    own = lambda t: t["who"] == F.col("assistant")
    head = lambda t: F.concat(F.lit(OPEN), F.when(own(t), "assistant").when(t["who"] == "system", "system").otherwise(
        F.concat(F.lit("user name="), t["who"])), F.lit("\n"))
    parts = F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), F.concat(t["said"], F.lit(CLOSE)).alias("body"), (own(t) & ~t["before"]).alias("own")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate("parts", nothing, lambda done, p: F.struct(
        (done["at"] + F.length(p["head"]) + F.length(p["body"])).alias("at"),
        F.when(p["own"], F.array_append(done["spans"], F.struct(
            (done["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))))
        .otherwise(done["spans"]).alias("spans")), lambda done: done["spans"])
    return (sections.join(speakers, ["conv", "section"]).withColumn("parts", parts)
            .select(F.col("conv").alias(conversation), "section", "assistant",
                    F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
                    spans.alias("mask")))


def run_rotate_perspectives(spark: SparkSession, source: str) -> DataFrame:
    """All conversations of the source from every participant's point of view."""
    return rotate_perspectives(table_scan(spark, source, "conversations"))
