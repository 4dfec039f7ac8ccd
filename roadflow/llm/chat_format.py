"""Conversations as training text: a template with turn marks, and the parser that reads it back.

Texts are written as they are. A turn that the parser would read back
differently, because its text holds one of the template's marks, is escaped:
every mark in it gets one more backslash, and the parser takes one away.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\\*)im_(start|end)\|>", r"<|\\$1im_$2|>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|\\(\\*)im_(start|end)\|>", r"<|$1im_$2|>")


def write_role(role: Column) -> Column:
    """A plain name as it is, anything else in hexadecimal behind an equals sign."""
    return F.when(role.rlike(r"\A[A-Za-z0-9_-]+\z"), role).otherwise(F.concat(F.lit("="), F.hex(F.encode(role, "UTF-8"))))


def read_role(role: Column) -> Column:
    return F.when(role.startswith("="), F.decode(F.unhex(F.substr(role, F.lit(2))), "UTF-8")).otherwise(role)


def read_turn(written: Column) -> Column:
    """Role and text of what stands between two starts of turns: the role up to the line's end, the text up to the first end mark."""
    role = F.substring_index(written, "\n", 1)
    text = F.substring_index(F.substr(written, F.length(role) + 2), TURN_END, 1)
    return F.struct(read_role(role).alias("role"), unescape(text).alias("text"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order."""
    parts = F.split(formatted, TURN_START.replace("|", r"\|"), -1)
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), read_turn)


def learned_text(formatted: Column, learned: Column) -> Column:
    """The text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(learned, lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"]))), "")


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One text per conversation, with the spans that a model learns to write.

    Returns conv_id, formatted and learned: start (from 0) and length, in code
    points, of each assistant text. Turns follow turn_column; rows that share a
    turn follow role and text, and repeated rows are repeated turns. A null turn
    comes first, null roles and texts are empty, and rows without a conversation
    id make up one conversation. Other columns aren't read. Every text is parsed
    again, and the job fails if that gives other turns.
    """
    empty = F.lit("")
    turns = turns.select(
        F.col(id_column).cast("long").alias("conv_id"), F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), empty).alias("role"), F.coalesce(F.col(text_column), empty).alias("text"),
    )
    start = F.concat(write_role(F.col("role")), F.lit("\n"))
    plain = F.concat(start, "text", F.lit(TURN_END))
    alone = F.size(F.split(plain, TURN_START.replace("|", r"\|"), -1)) == 1
    faithful = alone & (read_turn(plain)["text"] == F.col("text"))
    turns = turns.withColumn("start", start).withColumn("written", F.when(faithful, F.col("text")).otherwise(escape(F.col("text"))))
    turns = turns.withColumn("piece", F.concat(F.lit(TURN_START), "start", "written", F.lit(TURN_END + "\n")))
    earlier = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("place", F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0)))
    span = F.struct((F.col("place") + len(TURN_START) + F.length("start")).cast("int").alias("start"), F.length("written").alias("length"))
    gathered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "piece", "role", "text"))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("role") == LEARNED_ROLE, span))).alias("learned"),
    )
    formatted = gathered.withColumn("formatted", F.array_join("turns.piece", ""))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = F.when(read_turns(F.col("formatted")) == source, F.col("formatted")).otherwise(F.raise_error(F.lit("a formatted conversation reads back differently")).cast("string"))
    return formatted.select("conv_id", checked.alias("formatted"), "learned")


def describe_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and learned text read back from formatted conversations, as counts and digests."""
    turns = read_turns(F.col("formatted"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = formatted.select("conv_id", turns.alias("turns"), learned_text(F.col("formatted"), F.col("learned")).alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
