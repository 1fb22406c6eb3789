"""Message log readers, and idempotent writers for topics and tables."""
