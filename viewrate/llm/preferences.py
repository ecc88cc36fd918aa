"""Preference pairs for training: the shared start once as the prompt, then both completions, masked.

A pair is a chosen and a rejected conversation.  Their longest common run of first turns is the prompt.
What follows differs and becomes the two completions, where only what the assistant says counts
towards the loss.  The common run ends at the least turn that the two sides don't share, which is
a minimum per pair: no conversation is gathered to find it, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written, and the role that a model learns to play.
OPENING, CLOSING, LEARNT_ROLE = "<|{role}|>\n", "\n", "assistant"


def rendered() -> Column:
    """A turn as training text; a null text is empty and a null role is written as none."""
    before, after = OPENING.split("{role}")
    return F.concat(F.lit(before), F.coalesce("role", F.lit("")), F.lit(after), F.coalesce("text", F.lit("")), F.lit(CLOSING))


def preference_turns(turns: DataFrame) -> DataFrame:
    """``pair_id, part, turn, role, text, learnt`` with part ``prompt``, ``chosen`` or ``rejected``.

    ``turns`` holds ``pair_id, side, turn, role, text`` with side ``chosen`` or ``rejected``.  Rows of the
    prompt appear once.  A repeated row counts once; turns with one number but other words are
    different turns in the order of their role and text.  A turn without a number comes first.  Rows
    without a pair or with another side belong to no pair and are left out.
    """
    named = turns.where("pair_id IS NOT NULL AND side IN ('chosen', 'rejected')")
    met = named.groupBy("pair_id", F.coalesce("turn", F.lit(-(1 << 62))).alias("turn"), "role", "text").agg(
        F.max(F.col("side") == "chosen").alias("in_chosen"), F.max(F.col("side") == "rejected").alias("in_rejected"))
    ends = met.where("NOT (in_chosen AND in_rejected)").groupBy("pair_id").agg(F.min("turn").alias("ends"))
    parted = met.join(ends, "pair_id", "left").withColumn("shared", F.coalesce(F.col("turn") < F.col("ends"), F.lit(True)))
    sides = F.when(F.col("shared"), F.array(F.lit("prompt"))).otherwise(F.filter(
        F.array(F.when(F.col("in_chosen"), F.lit("chosen")), F.when(F.col("in_rejected"), F.lit("rejected"))), lambda s: s.isNotNull()))
    learnt = ~F.col("shared") & F.coalesce(F.col("role") == LEARNT_ROLE, F.lit(False))
    return parted.select("pair_id", F.explode(sides).alias("part"), "turn", "role", rendered().alias("text"), learnt.alias("learnt"))


def preference_pairs(turns: DataFrame) -> DataFrame:
    """``pair_id, prompt, chosen, chosen_mask, rejected, rejected_mask``, one row per pair.

    A mask lists the stretches of its completion that count towards the loss as ``begin, length`` in
    characters.  A side without turns of its own is empty.  See ``preference_turns`` for odd rows; it also is
    the form to train from where one conversation is too long for a row.
    """
    line = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), "text", "learnt")
    parts = preference_turns(turns).groupBy("pair_id").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("part") == part, line))).alias(part) for part in ("prompt", "chosen", "rejected")])

    def joined(part: str) -> Column:
        return F.array_join(F.transform(part, lambda t: t["text"]), "")

    def mask(part: str) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,length:int>>").alias("spans"))
        opening = F.length(F.lit(OPENING.replace("{role}", LEARNT_ROLE)))

        def add(so_far: Column, t: Column) -> Column:
            span = F.struct((so_far["at"] + opening).alias("begin"), (F.length(t["text"]) - opening).alias("length"))
            return F.struct((so_far["at"] + F.length(t["text"])).alias("at"), F.when(t["learnt"], F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"))

        return F.aggregate(part, start, add, lambda s: s["spans"])

    return parts.select("pair_id", joined("prompt").alias("prompt"), joined("chosen").alias("chosen"), mask("chosen").alias("chosen_mask"), joined("rejected").alias("rejected"), mask("rejected").alias("rejected_mask"))
