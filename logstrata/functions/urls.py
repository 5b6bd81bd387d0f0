"""Column expressions for request and referer URLs."""

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstrata.website import Website

# The characters that the raw layer removes from a request. Slashes and plus signs are preserved.
REQUEST_PUNCTUATION = '[%,|"#$&.=?-]'

_INVALID_PERCENT_ENCODING = "%(?![0-9A-Fa-f]{2})"
_REPLACEMENT_CHARACTER = "\ufffd"


def strip_punctuation(url: Column) -> Column:
    """Remove :data:`REQUEST_PUNCTUATION` from a URL to match the format stored in the layers."""
    return F.regexp_replace(url, REQUEST_PUNCTUATION, "")


def section(request: Column) -> Column:
    """Return the first path segment: empty for ``/``, null without a leading slash."""
    return F.when(
        request.startswith("/"), F.substr(F.substring_index(request, "/", 2), F.lit(2))
    )


def is_page_view(request: Column, site: Website) -> Column:
    """Check whether a request is non-null and not for a static asset."""
    non_asset_conditions = (
        ~request.startswith(prefix) for prefix in site.asset_prefixes
    )
    return reduce(and_, non_asset_conditions, request.isNotNull())


def is_on_site(referer: Column, site: Website) -> Column:
    """Check whether a referer is internal, using a case-sensitive match on the site's origin."""
    return referer.startswith(f"{site.origin}/")


def is_outside_link(referer: Column, site: Website) -> Column:
    """Check whether a referer is an external URL, ignoring ASCII case."""
    matches_origin = referer.rlike(rf"(?i)^{re.escape(site.origin)}(?:/|\z)")
    return ~is_on_site(referer, site) & referer.contains("://") & ~matches_origin


def referring_page(referer: Column, site: Website) -> Column:
    """Normalise an internal referer to the format of a stored request."""
    return strip_punctuation(F.substr(referer, F.lit(len(site.origin) + 1)))


def host(url: Column) -> Column:
    """Extract a URL's lowercase host without a leading ``www.``; empty if it has none."""
    hostname = F.regexp_extract(url, "^[A-Za-z]++://([^/?#:]*+)", 1)
    return F.regexp_replace(F.lower(hostname), r"^www\.", "")


def query_parameter(url: Column, name: str) -> Column:
    """Extract the first value of a query parameter without decoding it; empty if absent."""
    prefix = f"{name}="
    params = F.split(F.regexp_extract(url, r"(?s)^[^?]*+\?(.*)", 1), "&")
    first_match = F.get(F.filter(params, lambda param: param.startswith(prefix)), 0)
    return F.coalesce(F.substr(first_match, F.lit(len(prefix) + 1)), F.lit(""))


def decode_form_value(encoded: Column) -> Column:
    """Decode a form-encoded value; null for malformed percent-encoding or invalid UTF-8.

    Spark's decoder silently replaces invalid bytes with U+FFFD. To distinguish these from a U+FFFD
    in the input, the value is decoded a second time with each original U+FFFD replaced by a letter.
    """
    masked = F.regexp_replace(encoded, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "x")
    invalid = F.try_url_decode(masked).contains(_REPLACEMENT_CHARACTER)
    return F.when(
        ~encoded.rlike(_INVALID_PERCENT_ENCODING) & ~invalid, F.try_url_decode(encoded)
    )
