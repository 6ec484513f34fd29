"""File-based stores with atomic writes and idempotent loads."""
