"""claimflow: load spreadsheet claim reports that arrive by mail into current tables, on Spark.

The engine reads a mailbox (raw RFC 822 messages, or a decoded header log with its
sheet rows), admits listed senders, routes each message to the feeds whose keyword
is in its subject, expands the attached workbook into typed cell rows, cleans and
validates them, keeps the latest row per business key within each message and
applies a guarded upsert, message by message in arrival order, to a versioned
snapshot of the target table. Rejected rows, per-message counts, a disposition
ledger and an outbox of replies are tables of their own.
"""

from claimflow.specs import GOODWILL, TOTAL_LOSS, FEEDS, FeedSpec

__all__ = ["GOODWILL", "TOTAL_LOSS", "FEEDS", "FeedSpec"]
