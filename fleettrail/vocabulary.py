"""Constants and limits shared by the extension, the collectors and the stores."""

from typing import NamedTuple

# Event types, plus SUSPEND, a browser signal that closes a session but is not an event itself.
SESSION_START = "SESSION_START"
LOGIN = "LOGIN"
HEARTBEAT = "HEARTBEAT"
NAVIGATION = "NAVIGATION"
DOWNLOAD = "DOWNLOAD"
LOGOUT = "LOGOUT"
SESSION_END = "SESSION_END"
SUSPEND = "SUSPEND"

ACTIVITY_TYPES = (NAVIGATION, DOWNLOAD)
LIVE_TYPES = (NAVIGATION, DOWNLOAD, HEARTBEAT)
CLOSING_TYPES = (LOGOUT, SESSION_END)

# Defaults the stores write for missing event values.
UNKNOWN_DEVICE = "unknown"
UNKNOWN_CLIENT = "unknown"
UNKNOWN_TYPE = "UNKNOWN"
DEVICE_TYPE = "ChromeOS"

# Browser download verdicts that are not warnings.
ACCEPTED_VERDICT = "accepted"
HARMLESS_VERDICTS = ("safe", ACCEPTED_VERDICT)

HEARTBEAT_SECONDS = 300


class PolicyRange(NamedTuple):
    """Bounds and default for a numeric setting in a device's managed policy."""

    lowest: int
    default: int
    highest: int


TIMEOUT_MINUTES = PolicyRange(5, 20, 240)
BATCH_SIZE = PolicyRange(1, 50, 500)
FLUSH_INTERVAL_MS = PolicyRange(5_000, 30_000, 600_000)
