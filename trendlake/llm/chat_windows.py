"""Format conversations as training windows of limited length.

A conversation that exceeds the token budget is cut between turns. Running sums
of turn tokens say which window a turn belongs to. Every window begins with the
conversation's system turn and the last turns of the window before, as far as
the history budget reaches; these repeated turns are context only. The loss mask
covers each assistant text once, in its own window.

Everything is DataFrame expressions. A turn is written as
``<|turn|>role<|text|>text<|end|>``. Inside roles and texts, a backslash is put
into every ``<|`` (and one more into ``<\\|``, and so on), so no text can end a
turn or begin one, and the original can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
BUDGET = 2048
HISTORY = 512
#: A token, for budgets: a run of letters and digits, or any other character that isn't white space.
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"


def escape(text: Column) -> Column:
    """Put a backslash into each ``<|``, whatever backslashes it has already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def place_turns(conversations: DataFrame, budget: int, history: int) -> DataFrame:
    """Each turn once for every window that shows it: conv_id, position, role, text, tokens, window, repeated.

    The room for new turns is the budget without the system turn and the
    history. Turns are laid out one after another and the line is cut into
    stretches of that room; those within a stretch share a window, and one that
    reaches over a cut has its own.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("tokens", F.greatest(F.regexp_count("text", F.lit(TOKEN)), F.lit(1)).cast("long"))
    system = (F.col("position") == 1) & (F.col("role") == "system")
    room = F.greatest(F.lit(budget - history) - F.col("kept"), F.lit(max(1, budget // 4)))
    first, last = F.floor(F.col("before") / F.col("room")), F.floor((F.col("before") + F.col("tokens") - 1) / F.col("room"))
    laid = (
        turns.withColumn("position", F.row_number().over(order))
        .withColumn("system", system)
        .withColumn("kept", F.sum(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(so_far))
        .withColumn("before", F.sum(F.when(F.col("system"), 0).otherwise(F.col("tokens"))).over(so_far) - F.when(F.col("system"), 0).otherwise(F.col("tokens")))
        .withColumn("room", room)
        .withColumn("stretch", F.when(F.col("system"), 0).otherwise(2 * first + (first != last).cast("int")))
        .withColumn("new", (F.col("stretch") != F.lag("stretch", 1).over(order)) & (F.col("position") > 1) & ~F.lag("system", 1, False).over(order))
        .withColumn("window", F.coalesce(F.sum(F.col("new").cast("int")).over(so_far), F.lit(0)))
    )
    whole = Window.partitionBy("conv_id", "window")
    known = laid.withColumn("end", F.max(F.col("before") + F.col("tokens")).over(whole)).withColumn(
        "windows", F.max("window").over(Window.partitionBy("conv_id"))
    )
    again = (F.col("end") - F.col("before") <= history) & (F.col("window") < F.col("windows"))
    shown = (
        F.when(F.col("system"), F.sequence(F.lit(0).cast("long"), F.col("windows")))
        .when(again, F.array(F.col("window"), F.col("window") + 1))
        .otherwise(F.array("window"))
    )
    return known.select("conv_id", "position", "role", "text", "tokens", F.col("window").alias("own"), F.explode(shown).alias("window")).select(
        "conv_id", "position", "role", "text", "tokens", "window", (F.col("window") != F.col("own")).alias("repeated")
    )


def format_conversations(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Training windows of ``conversations`` (conv_id, turn, role, text; one row per turn).

    Returns conv_id, window (from 0), formatted, n_turns, n_repeated (turns at
    its start that an earlier window has as its own), n_tokens and loss_spans:
    the ranges [start, end) of ``formatted``, in code points, to learn from.
    Turns are ordered by ``turn``, equal ones by role and text; null texts and
    roles are empty; repeated rows are turns of their own. A window exceeds the
    budget only if its system turn or one of its turns leaves no room.
    """
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    inside = Window.partitionBy("conv_id", "window").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    written = (
        place_turns(conversations, budget, history)
        .select("conv_id", "window", "position", "role", "repeated", "tokens", head.alias("head"), escape(F.col("text")).alias("body"))
        .withColumn("upto", F.sum(F.length("head") + F.length("body") + len(END)).over(inside) - len(END))
    )
    learned = F.when((F.col("role") == "assistant") & ~F.col("repeated"), F.struct((F.col("upto") - F.length("body")).alias("start"), F.col("upto").alias("end")))
    pieces = F.array_sort(F.collect_list(F.struct("position", F.concat("head", "body", F.lit(END)).alias("piece"))))
    return written.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("formatted"),
        F.count(F.lit(1)).alias("n_turns"),
        F.count_if("repeated").alias("n_repeated"),
        F.sum("tokens").alias("n_tokens"),
        F.array_sort(F.collect_list(learned)).alias("loss_spans"),
    )


def restore_conversations(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: conv_id, window, turns (role and text of each turn that isn't repeated) and learned (texts under the loss mask)."""
    written = F.filter(F.split("formatted", r"<\|end\|>", -1), lambda piece: piece != "")
    own = F.slice(written, F.col("n_repeated").cast("int") + 1, F.greatest(F.col("n_turns") - F.col("n_repeated"), F.lit(0)).cast("int"))
    parts = F.transform(own, lambda piece: F.split(F.substr(piece, F.lit(len(TURN) + 1)), r"<\|text\|>", -1))
    return windows.select(
        "conv_id",
        "window",
        F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text"))).alias("turns"),
        F.transform(
            "loss_spans", lambda s: unescape(F.substr("formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
        ).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back and sum up each: its turns and what is learned from it, as digests."""
    restored = restore_conversations(format_conversations(conversations))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    joined = restored.select(
        "conv_id", F.size("turns").alias("n"), "formatted_chars", F.struct("window", lines.alias("turns"), F.array_join("learned", "").alias("learned")).alias("part")
    )
    whole = joined.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.array_sort(F.collect_list("part")).alias("parts"), F.sum("formatted_chars").alias("formatted_chars"))
    text = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(text("turns"), 256).alias("turns_sha256"),
        F.length(text("learned")).cast("long").alias("loss_chars"),
        F.sha2(text("learned"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
