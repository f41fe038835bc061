"""Chat conversations as training examples, one per assistant turn.

Each assistant turn becomes an example of its own: all turns before it are
context and only its text is trained on.  Turns after the last assistant turn
form a closing example with nothing to train on, so the output holds every
conversation whole and can be read back.

A turn is written ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break.  Inside roles and texts a backslash is put
into every ``<|`` (and one more where there are some already), so a control
string in a text never marks a turn and the original can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def escape_role(role: Column) -> Column:
    """A role on one line: its line breaks are written as %0A."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def expand_replies(turns: DataFrame) -> DataFrame:
    """One training example per assistant turn.

    Takes ``conv_id, turn, role, text``.  Turns are ordered by number with null last, and equal numbers by role and
    text; repeated rows are repeated turns.  Null roles and texts count as empty.  Returns ``conv_id, example``
    (number within the conversation), ``formatted`` and the trainable span ``loss_start, loss_end`` in characters,
    end exclusive.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = F.transform(
        "turns",
        lambda t: F.struct(
            (t["role"] == "assistant").alias("reply"),
            F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("body"),
        ),
    )
    # An example ends at each reply, and at the last turn where that is none.
    ends = F.filter(
        F.transform("written", lambda t, i: F.when(t["reply"] | (i == F.size("written") - 1), i)), lambda i: i.isNotNull()
    )
    examples = conversations.select("conv_id", written.alias("written")).select(
        "conv_id", "written", F.posexplode(ends).alias("example", "last")
    )
    final = F.col("written")[F.col("last")]
    context = F.transform(
        F.slice("written", F.lit(1), F.col("last")), lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))
    )
    return (
        examples.select(
            "conv_id", "example", final.alias("final"), F.concat(F.array_join(context, ""), final["head"]).alias("prompt")
        )
        .withColumn("loss_start", F.length("prompt").cast("long"))
        .select(
            "conv_id",
            "example",
            F.concat("prompt", "final.body", F.lit(END + "\n")).alias("formatted"),
            "loss_start",
            (F.col("loss_start") + F.when(F.col("final.reply"), F.length("final.body")).otherwise(0)).alias("loss_end"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted example, as they were before formatting."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def parse(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, parse)


def read_losses(examples: DataFrame) -> DataFrame:
    """Conversations restored from their examples: ``conv_id, turns, trained, formatted_chars``.

    The last example holds all turns; ``trained`` is the unescaped text under every example's loss span, in order.
    """
    span = F.substr("formatted", F.col("loss_start").cast("int") + 1, (F.col("loss_end") - F.col("loss_start")).cast("int"))
    per_conversation = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", unescape(span).alias("text")))).alias("spans"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
    )
    return per_conversation.select(
        "conv_id",
        read_turns(F.col("whole")).alias("turns"),
        F.array_join(F.col("spans.text"), "").alias("trained"),
        "formatted_chars",
    )
