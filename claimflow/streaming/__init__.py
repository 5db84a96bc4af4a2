"""Structured Streaming: drain a mailbox incrementally into versioned targets."""
