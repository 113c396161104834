"""Chat logs: collapse cumulative snapshots and render what is left.

Chat services often log a conversation again after every turn, so the log holds each conversation many
times over, cut at different lengths. Every turn gets a rolling hash of all turns up to it. A
conversation whose last hash occurs inside a longer one is a snapshot of that one; an anti-join keeps
only the conversations that nothing continues, and equal ones are kept once.

Turns are numbered and hashed in chunks, whose offsets are added afterwards, so a conversation of any
length is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stimmung.operators.ranking import ordinal
from stimmung.session import cut_lineage

CHUNK_TURNS = 256
PART_TURNS = 65_536


def rolling_hashes(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` with ``place`` (from 1) and the hashes ``prefix_a`` and ``prefix_b`` of all turns
    up to and including this one, in order."""
    chunked = turns.withColumn("chunk", F.floor(F.coalesce("turn", F.lit((1 << 62))) / CHUNK_TURNS))
    placed = ordinal(chunked, ["conv_id"], ["chunk"], [F.asc_nulls_last("turn"), "role", "text"], out="place")
    placed = cut_lineage(placed.withColumns({
        "own_a": F.xxhash64("place", "role", "text"), "own_b": F.xxhash64("text", "role", "place", F.lit(17))}))
    chunks = placed.groupBy("conv_id", "chunk").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"))
    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select("conv_id", "chunk", *[
        F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"before_{c}") for c in ("a", "b")])
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return (placed.join(offsets, ["conv_id", "chunk"])
            .withColumns({f"prefix_{c}": F.bit_xor(f"own_{c}").over(so_far).bitwiseXOR(F.col(f"before_{c}")) for c in ("a", "b")})
            .select("conv_id", "turn", "role", "text", "place", "prefix_a", "prefix_b"))


def collapse_snapshots(conversations: DataFrame) -> DataFrame:
    """The turns of the conversations that no other one continues, with their ``place``.

    A turn repeated as a whole row counts once. Turns that share a number follow each other by role and
    text, and turns without a number come last. Null roles and texts read as empty. Turns without
    ``conv_id`` belong to no conversation and are left out. Of equal conversations the smallest id stays."""
    turns = conversations.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    hashed = cut_lineage(rolling_hashes(turns.filter("conv_id is not null").distinct()))
    key = ["place", "prefix_a", "prefix_b"]
    ends = hashed.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("end")).select("conv_id", "end.*")
    lasts = ends.groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    continued = (hashed.join(ends.select("conv_id", F.col("place").alias("turns")), "conv_id")
                 .filter("place < turns").select(*key).distinct())
    kept = lasts.join(continued, key, "left_anti").select("conv_id")
    return hashed.join(kept, "conv_id").select("conv_id", "place", "role", "text")


def render_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Training texts from ``turns(conv_id, place, role, text)``: ``conv_id``, ``part``, ``n_turns`` and ``text``, each turn headed by
    its role. A conversation is one text. Only one of over ``part_turns`` turns continues in further parts, so that a log
    that never ends, as of a bot, is not gathered in one row. Markers that occur in
    a turn's own text are broken up, so no text can pose as another speaker."""
    role = F.when(F.col("role") == "", "unknown").otherwise(F.col("role"))
    safe = lambda c: F.regexp_replace(c, r"<\|", "< |")
    turn = F.concat(F.lit("<|"), safe(role), F.lit("|>\n"), safe(F.col("text")), F.lit("\n"))
    parts = turns.select("conv_id", F.floor((F.col("place") - 1) / part_turns).alias("part"), F.struct("place", turn.alias("text")).alias("turn"))
    gathered = parts.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return gathered.select("conv_id", "part", F.size("turns").alias("n_turns"), F.array_join("turns.text", "").alias("text"))
