"""Order messages by what they reply to, found through the passages they quote.

Lines that begin with ``>`` are quotes, and each further ``>`` is one level more.
The digest of a quoted passage, without layout and case, is joined with those of
what the conversation's messages say themselves. The first message that said it is
the one replied to. Messages then follow the message that began their thread, and
lose the quotes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.storage import stored

_MARKS = re.compile(r"^(?:[ \t]?>)+[ \t]?")
_NOT_WORDS = re.compile(r"[\W_]+")


def split_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """What the message itself says, and each quoted passage with its level."""
    own, quoted = [], []
    before = 0
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        if not level:
            own.append(line)
        elif level == before:
            quoted[-1][1].append(line[marks.end() :])
        else:
            quoted.append((level, [line[marks.end() :]]))
        before = level
    return ("\n".join(own).strip() if quoted else text), [(level, "\n".join(lines)) for level, lines in quoted]


def _digests(text: str) -> set[str]:
    """Digests of a passage and of each of its lines, by their words alone."""
    parts = {_NOT_WORDS.sub(" ", x.lower()).strip() for x in (text, *text.split("\n"))}
    return {hashlib.md5(x.encode()).hexdigest() for x in parts if x}


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        own, said, quoted = [], [], []
        for text in batch["text"]:
            rest, quotes = split_quotes(text or "")
            own.append(None if text is None else rest)
            said.append(sorted(_digests(rest)))
            quoted.append([{"level": level, "digest": x} for level, passage in quotes for x in sorted(_digests(passage))])
        yield batch.assign(text=pd.Series(own, index=batch.index, dtype=object), said=said, quoted=quoted)


def _threads(links: DataFrame) -> DataFrame:
    """For links (conv, turn, reply_to): ``thread``, where each chain of replies begins.

    Each step follows twice as many replies as the last one. A message whose thread
    is found takes no further part, so a thread with many replies is looked up once.
    """
    replies = links.select("conv", F.col("turn").alias("thread"), F.lit(False).alias("begins"))
    found = links.select("conv", "turn", F.col("reply_to").alias("thread")).join(replies, ["conv", "thread"], "left")
    found = stored(found.select("conv", "turn", "thread", F.coalesce("begins", F.lit(True)).alias("begins")), "threads")
    settled = found.where("begins")
    while not (moving := found.where("not begins")).isEmpty():
        further = settled.unionByName(moving).select("conv", F.col("turn").alias("thread"), F.col("thread").alias("earlier"), "begins")
        found = moving.select("conv", "turn", "thread").join(further, ["conv", "thread"])
        found = stored(found.select("conv", "turn", F.col("earlier").alias("thread"), "begins"), "threads")
        settled = settled.unionByName(found.where("begins"))
    return settled.select("conv", "turn", "thread")


def order_by_replies(
    messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Messages without quotes, ordered by conversation, thread and turn.

    Returns conv_id, thread (the turn that began it), turn, reply_to (null where
    nothing earlier is quoted), role and text. Of several quotes, the least nested
    one decides, then the latest message. A reply always comes after the message
    that it replies to.

    A null text stays null and links with nothing; neither do rows without a
    conversation or turn. Messages that share a turn are one message to reply to,
    and repeated rows stay. An empty table gives an empty result; other columns are
    ignored.
    """
    conv, turn, role = (messages.schema[c].dataType.simpleString() for c in (conv_col, turn_col, role_col))
    rows = messages.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    schema = f"conv {conv}, turn {turn}, role {role}, text string, said array<string>, quoted array<struct<level: int, digest: string>>"
    parsed = stored(rows.mapInPandas(_passages, schema), "messages")

    said = parsed.select("conv", "turn", F.explode("said").alias("digest")).groupBy("conv", "digest").agg(F.min("turn").alias("reply_to"))
    quoted = parsed.select("conv", "turn", F.inline("quoted"))
    found = quoted.join(said, ["conv", "digest"]).where(F.col("reply_to") < F.col("turn"))
    nearest = F.min(F.struct("level", (-F.col("reply_to")).alias("back"), "reply_to"))
    links = stored(found.groupBy("conv", "turn").agg(nearest.alias("x")).select("conv", "turn", "x.reply_to"), "replies")

    placed = links.join(_threads(links), ["conv", "turn"])
    ordered = parsed.select("conv", "turn", "role", "text").join(placed, ["conv", "turn"], "left")
    ordered = ordered.select(F.col("conv").alias("conv_id"), F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to", "role", "text")
    return ordered.repartitionByRange("conv_id", "thread", "turn").sortWithinPartitions("conv_id", "thread", "turn")
