"""Column expressions for hostnames and IP addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettrail.functions.binding import ColumnOrName, to_column
from fleettrail.functions.text import blank_to_null, trim_space

_HOST_PATTERN = (
    r"\A[A-Za-z][A-Za-z0-9+.-]*+://"  # scheme
    r"(?:[^/?#]*@)?+"  # credentials
    r"(?!:\d*+(?:[/?#]|\z))([^/?#]+?)"  # host (must not be a bare port)
    r"(?::\d*+)?(?:[/?#]|\z)"  # port
)
_IPV4_PATTERN = r"(?<!\d)\d++\.\d++\.\d++\.\d++"
# The private IPv4 ranges 10/8, 172.16/12 and 192.168/16.
_PRIVATE_IP_PATTERN = r"\A(?:10|172\.(?:1[6-9]|2\d|3[01])|192\.168)\."


def url_host(url: ColumnOrName) -> Column:
    """Extract the host verbatim, or null. Unlike `parse_url`, the rest of the URL may be invalid."""
    return F.get(F.regexp_extract_all(url, F.lit(_HOST_PATTERN), 1), 0)


def resolve_domain(
    domain: ColumnOrName = "domain", url: ColumnOrName = "url"
) -> Column:
    """Return the lowercase domain, falling back to the URL host if the domain is blank."""
    return F.lower(F.coalesce(blank_to_null(domain), url_host(url)))


def extract_first_ipv4(probe_text: ColumnOrName) -> Column:
    """Extract the first dotted-quad address from network probe text, verbatim."""
    return F.get(F.regexp_extract_all(probe_text, F.lit(_IPV4_PATTERN), 0), 0)


def address_confidence(address: ColumnOrName) -> Column:
    """Return HIGH for a private address, LOW for any other, and UNAVAILABLE for null."""
    address = to_column(address)
    return (
        F.when(address.isNull(), "UNAVAILABLE")
        .when(address.rlike(_PRIVATE_IP_PATTERN), "HIGH")
        .otherwise("LOW")
    )


def extract_client_address(forwarded_for: ColumnOrName) -> Column:
    """Extract the first hop of an X-Forwarded-For header."""
    return trim_space(F.substring_index(forwarded_for, ",", 1))
