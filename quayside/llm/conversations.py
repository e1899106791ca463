"""Keep only the longest log of each conversation, and write it out as one training text.

Chat systems often log a conversation again after every turn. A log whose turns all open
another, longer log adds nothing. Every prefix of turns gets a hash that is rolled on turn
by turn; logs whose whole hash is some other log's shorter prefix are removed by an
anti-join. Only narrow rows of hashes are compared; texts are read again for the logs kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns``, ``copies`` and ``text`` of every conversation that no longer one begins with.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns follow
    each other by number, then role and text; a turn logged twice in one conversation counts once.
    Of logs with the same turns the smallest id stays, and ``copies`` says how many there were. NULL
    roles and texts differ from empty ones in comparison and are written as empty. Turns without a
    ``conv_id`` are one conversation. A conversation has to fit in a row, as its text does. A turn marker
    that a role or text contains itself gets a space after its ``<``, so that nobody can write turns of others.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    marks = [F.xxhash64(F.lit(seed), "role", F.col("role").isNull(), "text", F.col("text").isNull()).alias(name) for seed, name in ((1, "a"), (2, "b"))]
    hashed = turns.select("conv_id", "turn", "role", *marks).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "a", "b")
    placed = hashed.select("conv_id", F.row_number().over(order).alias("length"), F.lead(F.lit(1)).over(order).isNull().alias("last"), "a", "b")
    upto = Window.partitionBy("conv_id").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    rolled = [F.bit_xor(F.xxhash64("length", name)).over(upto).alias(name) for name in "ab"]
    prefixes = placed.select("conv_id", "length", "last", *rolled)
    whole = prefixes.where("last").groupBy("length", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    longer = prefixes.where("not last").select("length", "a", "b").distinct()
    kept = whole.join(longer, ["length", "a", "b"], "left_anti").select(F.col("conv_id").alias("kept_id"), F.col("length").cast("long").alias("n_turns"), "copies")

    said = lambda value: F.regexp_replace(F.coalesce(value, F.lit("")), r"<(?=\|im_(start|end)\|>)", "< ")
    written = F.transform("turns", lambda t: F.concat(F.lit("<|im_start|>"), said(t["role"]), F.lit("\n"), said(t["text"]), F.lit("<|im_end|>\n")))
    return (
        turns.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
        .groupBy("conv_id", "n_turns", "copies")
        .agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
        .select("conv_id", "n_turns", "copies", F.concat_ws("", written).alias("text"))
    )
