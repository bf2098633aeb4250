"""Turns conversations into training examples, one for each reply of the assistant.

An example is the conversation up to and including one reply; only that reply bears loss.
Turns stand between markers. Where a text itself holds the start of a marker, a backslash
goes into it, and reading back takes exactly that backslash out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, STOP = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_replies(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turns``, ``text``, ``loss_start``, ``loss_chars`` and ``last`` of each example.

    Turns go by ``turn``, missing numbers first, ties by role and text; repeated rows are
    turns of their own; missing roles and texts are empty. A conversation that does not
    end with a reply has one more example without loss, so that no turn is lost; it is
    marked ``last``, as is the reply that ends a conversation. Offsets count code points
    from 0. The examples of a conversation together grow with the square of its length.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("said"))
    marked = F.transform("said", lambda t: F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(STOP)))
    each = whole.select("conv_id", marked.alias("marked"), F.posexplode("said").alias("at", "turn"))
    last = F.col("at") == F.size("marked") - 1
    trained = F.col("turn.role") == TRAINED_ROLE
    loss_chars = F.when(trained, F.length(escape(F.col("turn.text")))).otherwise(0)
    return each.filter(trained | last).select(
        "conv_id",
        (F.col("at") + 1).alias("turns"),
        F.array_join(F.slice("marked", F.lit(1), F.col("at") + 1), "").alias("text"),
        loss_chars.alias("loss_chars"),
        last.alias("last"),
    ).withColumn("loss_start", F.length("text") - len(STOP) - F.col("loss_chars"))


def read_turns(text: Column) -> Column:
    """The turns of an example's text: an array of ``role`` and ``text``."""
    marked = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t != "")
    said = F.transform(marked, lambda t: F.substr(t, F.lit(len(START) + 1)))
    return F.transform(
        said,
        lambda t: F.struct(
            F.url_decode(F.substring_index(t, "\n", 1)).alias("role"),
            unescape(F.substr(t, F.instr(t, "\n") + 1)).alias("text"),
        ),
    )


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    Checksums of all its turns and of all that bears loss, to compare with the source.
    """
    examples = format_replies(conversations)
    reply = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_chars")))
    found = examples.groupBy("conv_id").agg(
        F.max(F.when(F.col("last"), F.col("text"))).alias("whole"),
        F.sort_array(F.collect_list(F.struct("turns", reply.alias("reply")))).alias("replies"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"),
    )
    turns = F.transform(read_turns(F.col("whole")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = found.select("conv_id", "formatted_chars", turns.alias("turns"), F.array_join("replies.reply", "").alias("loss"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
