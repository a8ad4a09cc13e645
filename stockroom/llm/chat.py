"""Training examples from conversations, one for every assistant reply.

Each turn other than a reply is written ``[INST]role<newline>text[/INST]`` and
each reply ``text</s>``.  Where a text holds one of these control strings
itself, a backslash goes behind its first character, and one more where
backslashes stand there already, so that every text can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
REPLY = "assistant"
_INSIDE = r"(/?INST\]|/?s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_INSIDE}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_INSIDE}", "$1$2$3")


def training_examples(turns: DataFrame) -> DataFrame:
    """Expand conversations (``conv_id, turn, role, text``) into examples.

    Every assistant turn becomes an example whose text is all turns before it
    and the reply; ``loss_start`` and ``loss_end`` (code points, end exclusive)
    mark the reply, the only part to train on.  If a conversation ends with
    another role, a last example holds it whole with nothing to train on, so no
    turn is lost.  ``example`` counts from 1 to ``examples`` in a conversation.

    Turns follow ``turn``, null first; rows that tie are ordered by role and
    text, and repeated rows stay.  A null text or role is empty, and line breaks
    in a role become blanks.  An empty table gives no examples.  The output of
    one conversation grows with the square of its turns, as each reply repeats
    its context; a conversation is held in one row.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"\n", " ")
    told = F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(told)).alias("told"))

    def piece(turn: Column) -> Column:
        text = escape(turn["text"])
        asked = F.concat(F.lit(OPEN), escape(turn["role"]), F.lit("\n"), text, F.lit(CLOSE))
        return F.when(turn["role"] == REPLY, F.concat(text, F.lit(END))).otherwise(asked)

    count = F.size("told")
    targets = F.filter(
        F.sequence(F.lit(1), count), lambda i: (F.col("told")[i - 1]["role"] == REPLY) | (i == count)
    )
    examples = whole.select(
        "conv_id",
        F.transform("told", piece).alias("pieces"),
        F.transform("told", lambda turn: turn["role"] == REPLY).alias("replies"),
        F.size(targets).alias("examples"),
        F.posexplode(targets).alias("example", "upto"),
    )
    reply = F.col("replies")[F.col("upto") - 1]
    last = F.length(F.col("pieces")[F.col("upto") - 1])
    length = F.length("text")
    return examples.select(
        "conv_id",
        (F.col("example") + 1).alias("example"),
        "examples",
        F.array_join(F.slice("pieces", F.lit(1), F.col("upto")), "").alias("text"),
        F.when(reply, last).otherwise(0).alias("trained"),
        F.when(reply, len(END)).otherwise(0).alias("behind"),
    ).select(
        "conv_id",
        "example",
        "examples",
        "text",
        (length - F.greatest("trained", "behind")).alias("loss_start"),
        (length - F.col("behind")).alias("loss_end"),
    )


def read_turns(text: Column) -> Column:
    """The turns written in an example's text, as an array of (role, text)."""
    pieces = F.regexp_extract_all(text, F.lit(r"(?s)(.*?(?:\[/INST\]|</s>))"), F.lit(1))

    def turn(piece: Column) -> Column:
        asked = F.substring(piece, F.lit(len(OPEN) + 1), F.length(piece) - len(OPEN + CLOSE))
        said = F.substring(piece, F.lit(1), F.length(piece) - len(END))
        at = F.instr(asked, "\n")
        return F.when(
            piece.startswith(OPEN),
            F.struct(
                unescape(F.substring(asked, F.lit(1), at - 1)).alias("role"),
                unescape(F.substring(asked, at + 1, F.length(asked))).alias("text"),
            ),
        ).otherwise(F.struct(F.lit(REPLY).alias("role"), unescape(said).alias("text")))

    return F.transform(pieces, turn)


def example_digests(examples: DataFrame) -> DataFrame:
    """What training examples hold, read back from their text, per conversation.

    Counts and SHA-256 digests of all turns and of the text under the loss masks.
    """
    masked = F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    read = examples.select(
        "conv_id",
        "example",
        F.when(F.col("example") == F.col("examples"), read_turns(F.col("text"))).alias("turns"),
        unescape(masked).alias("trained"),
        F.length("text").alias("chars"),
    )
    written = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    parts = F.sort_array(F.collect_list(F.struct("example", "trained")))["trained"]
    return (
        read.withColumn("n_turns", F.size("turns"))
        .withColumn("digest", F.sha2(F.array_join(written, ""), 256))
        .groupBy("conv_id")
        .agg(
            F.max("n_turns").cast("long").alias("n_turns"),
            F.max("digest").alias("turns_sha256"),
            F.array_join(parts, "").alias("trained"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
