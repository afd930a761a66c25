"""Training dialogues from every speaker's point of view, in DataFrame functions only.

Each dialogue is rendered once per participant: that participant's turns become the
assistant's and are trained on, the others speak as named users. System turns set the
scene in every rendering and are never a participant.

Long dialogues are rendered in parts of ``PART_TURNS`` turn numbers, so no task gathers
a whole dialogue; parts concatenated in order give the full text. The texts move once:
participants are found from the speaker column alone and joined on (dialogue, part),
the key by which the turns are already placed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TURNS = 256
START, END = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"


def _header(turn: Column, perspective: Column) -> Column:
    """Opening of a turn; only letters, digits, ``_`` and ``-`` of a name are kept."""
    name = F.regexp_replace(turn["speaker"], r"[^\p{L}\p{N}_-]+", "_")
    role = (F.when(turn["speaker"] == SYSTEM, F.lit(SYSTEM))
             .when(turn["speaker"] == perspective, F.lit("assistant"))
             .otherwise(F.concat(F.lit("user name="), name)))
    return F.concat(F.lit(START), role, F.lit("\n"))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """One row per dialogue, participant and part.

    Takes conv_id, turn, role (the speaker) and text; other columns are ignored.
    Returns conv_id, perspective, part, n_turns, text and mask, an array of
    (chars, train) runs that covers ``text`` in order; runs to train on hold the words
    and end mark of the participant's own turns.

    Null speakers are named ``unknown``; null texts are empty turns. A repeated row is
    rendered once; other rows that share a turn number follow each other by speaker and
    text. Turns without a number belong to the first part. Dialogues of system turns only
    have no participant and give no row, as does an empty table.
    """
    # A one-field struct equals itself even if its field is null, so plain equi-joins
    # on it keep dialogues without an id and reuse the grouping's partitioning.
    said = turns.select(
        F.struct("conv_id").alias("dialogue"), F.col("turn"),
        F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0)).cast("long").alias("part"),
        F.coalesce(F.col("role"), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col("text"), F.lit("")).alias("words"))
    participants = (said.where(F.col("speaker") != SYSTEM)
                        .select("dialogue", F.col("speaker").alias("perspective")).distinct())
    views = said.select("dialogue", "part").distinct().join(participants, "dialogue")
    gathered = said.groupBy("dialogue", "part").agg(
        F.array_sort(F.collect_set(F.struct("turn", "speaker", "words"))).alias("turns"))
    rendered = gathered.join(views, ["dialogue", "part"])
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(_header(t, F.col("perspective")).alias("text"), F.lit(False).alias("train")),
        F.struct(F.concat(t["words"], F.lit(END)).alias("text"),
                 (t["speaker"] == F.col("perspective")).alias("train")))))
    return (rendered.withColumn("pieces", pieces)
                    .select("dialogue.conv_id", "perspective", "part", F.size("turns").alias("n_turns"),
                            F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("text"),
                            F.transform("pieces", lambda p: F.struct(
                                F.length(p["text"]).alias("chars"), p["train"].alias("train"))).alias("mask")))
