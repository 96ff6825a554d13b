"""Readers and writers: feeds, extracts, archives, RSS, ledger and snapshots."""
