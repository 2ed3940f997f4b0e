"""Chat training texts from logged conversations, without repeated snapshots.

Chat logs often hold a conversation many times, saved again after every turn.
Each turn gets a rolling hash of the conversation up to it; a conversation
whose whole hash is the hash of a longer one's prefix is a snapshot of that
one and goes. What is left is rendered as one text per conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import read_corpus_table

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

MAXIMAL_CONVERSATIONS_SQL = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, role, text FROM conversations WHERE conv_id IS NOT NULL
), whole AS (
    SELECT conv_id, count(*) AS n_turns,
           list({'role': role, 'text': text} ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS said
    FROM turns GROUP BY conv_id
)
SELECT a.conv_id, a.n_turns FROM whole a
WHERE NOT EXISTS (
    SELECT 1 FROM whole b
    WHERE (b.n_turns > a.n_turns OR b.n_turns = a.n_turns AND b.conv_id < a.conv_id)
      AND b.said[1:a.n_turns] = a.said)
"""


def collapse_snapshots(turns: DataFrame) -> DataFrame:
    """Conversations that are no prefix of a longer one: (conv_id, n_turns, turns).

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn,
    then role and text, nulls first; a row logged twice counts once; rows
    without a conv_id belong to no conversation and are left out. Prefixes
    compare roles and texts, not turn numbers. Of equal conversations the
    smallest conv_id stays.
    """
    conversations = (
        turns.filter("conv_id is not null")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    )
    said = conversations.select(
        "conv_id",
        F.size("turns").alias("n_turns"),
        F.posexplode(
            F.transform(
                "turns",
                lambda t, i: F.struct(
                    *[F.xxhash64(F.lit(seed), i, F.isnull(t.role), t.role, F.isnull(t.text), t.text) for seed in (1, 2)]
                ),
            )
        ).alias("place", "hash"),
    )
    # Hashes carry their place, so their exclusive-or up to a turn stands for the ordered prefix.
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = said.select(
        "conv_id",
        "n_turns",
        (F.col("place") + 1).alias("length"),
        F.bit_xor("hash.col1").over(so_far).alias("a"),
        F.bit_xor("hash.col2").over(so_far).alias("b"),
    )
    key = ["length", "a", "b"]
    whole = prefixes.filter("length = n_turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    inner = prefixes.filter("length < n_turns").select(*key).distinct()
    maximal = whole.join(inner, key, "left_anti").select("conv_id")
    return conversations.join(maximal, "conv_id").select("conv_id", F.size("turns").cast("long").alias("n_turns"), "turns")


def render(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text): turns between start and end marks, each headed by its role.

    A null role reads ``unknown``; a null text is an empty turn.
    """
    turn = F.transform(
        "turns",
        lambda t: F.concat(
            F.lit(TURN_START), F.coalesce(t.role, F.lit("unknown")), F.lit("\n"), F.coalesce(t.text, F.lit("")), F.lit(TURN_END)
        ),
    )
    return conversations.select("conv_id", "n_turns", F.concat_ws("", turn).alias("text"))


def format_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal logged conversation as one chat training text."""
    return render(collapse_snapshots(read_corpus_table(spark, tables_dir, "conversations", "conv_id", "turn", "role", "text")))
