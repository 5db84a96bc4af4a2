"""Plans: the feed load and the mailbox run, composed from the operators."""
