"""Admission and routing of messages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.specs import FEEDS, FeedSpec


def normalized_allowlist(allowlist: DataFrame) -> DataFrame:
    """One entry per case-folded sender, with the reply address trimmed."""
    return allowlist.groupBy(F.lower("sender").alias("sender_key")).agg(
        F.min(F.trim(F.regexp_replace("reply_to", r"^\s+|\s+$", ""))).alias("reply_to")
    )


def sender_allowlist(messages: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Admit messages whose decoded sender equals a listed sender, ignoring case.

    Returns message_id, sender, admitted, reply_to for every message with a sender.
    Matching is not authentication: an address inside the sender text is not checked.
    """
    allow = normalized_allowlist(allowlist)
    m = messages.filter(F.col("sender").isNotNull()).select("message_id", "sender")
    joined = m.join(allow, F.lower(m["sender"]) == allow["sender_key"], "left")
    return joined.select(
        "message_id",
        "sender",
        allow["sender_key"].isNotNull().alias("admitted"),
        allow["reply_to"],
    )


def feed_array(subject, specs: Iterable[FeedSpec] = FEEDS.values()):
    """Array of the feeds whose keyword occurs in the subject (plain substring)."""
    s = F.col(subject) if isinstance(subject, str) else subject
    return F.array_compact(F.array(*[F.when(s.contains(spec.keyword), F.lit(spec.name)) for spec in specs]))


def subject_route(messages: DataFrame, specs: Iterable[FeedSpec] = FEEDS.values()) -> DataFrame:
    """One row per (message, feed); a message with no keyword or no subject gets feed NULL."""
    feeds = feed_array("subject", list(specs))
    return messages.select("message_id", F.explode_outer(F.when(F.size(feeds) > 0, feeds)).alias("feed"))


def sender_spellings(messages: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Per listed sender: every spelling (letter case) that reached the mailbox.

    One row per allow-list entry and decoded spelling with its message count, plus the
    number of spellings of that entry, to spot senders that match only by case folding.
    """
    allow = allowlist.select(F.col("sender").alias("listed"), F.lower("sender").alias("sender_key"))
    m = messages.filter(F.col("sender").isNotNull()).select("message_id", "sender")
    j = m.join(allow, F.lower(m["sender"]) == allow["sender_key"])
    counts = j.groupBy("listed", "sender").agg(F.count("*").alias("messages"))
    return counts.withColumn("spellings", F.count("*").over(Window.partitionBy("listed")))
