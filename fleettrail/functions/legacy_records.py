"""Landing record format for legacy requests: the unmodified body followed by a trailer.

The trailer is tab, `keyId=KEY`, tab, `client=CLIENT`, line feed. Bodies can span lines, so
multi-record files end each record with the ASCII record separator, which valid JSON never contains.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettrail.functions.binding import ColumnOrName, to_column
from fleettrail.vocabulary import UNKNOWN_CLIENT

RECORD_SEPARATOR = "\x1e"

_RECORD_PATTERN = r"(?s)\A(.*)\tkeyId=([^\t\n]*+)\tclient=([^\t\n]*+)\n?\z"
# Characters that would corrupt a trailer, paired with their escape sequences.
_ESCAPES = (("%", "%25"), ("\t", "%09"), ("\n", "%0A"), (RECORD_SEPARATOR, "%1E"))


def serialize_record() -> Column:
    """Serialize a request as its body followed by the trailer."""
    key_id = _escape(F.coalesce("key_id", F.lit("")))
    client = _escape(F.coalesce("client", F.lit(UNKNOWN_CLIENT)))
    return F.concat(
        "body", F.lit("\tkeyId="), key_id, F.lit("\tclient="), client, F.lit("\n")
    )


def split_record(record: ColumnOrName) -> dict[str, Column]:
    """Extract the raw `body`, `key_id` and `client`; all are empty if the trailer is malformed."""
    names = ("body", "key_id", "client")
    return {
        name: F.regexp_extract(record, _RECORD_PATTERN, group)
        for group, name in enumerate(names, 1)
    }


def unescape(text: ColumnOrName) -> Column:
    """Restore a key ID or client escaped by `serialize_record`."""
    text = to_column(text)
    for char, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(char))
    return text


def _escape(text: Column) -> Column:
    for char, escaped in _ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text
