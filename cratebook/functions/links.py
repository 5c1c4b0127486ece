"""Normalize master and release URLs to canonical catalog links."""

from string import digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    when,
)

from cratebook.functions import cells
from cratebook.functions.cells import ColumnOrName, to_column

CATALOG_SITE = "https://www.catalog.example/"
MASTER_PREFIX = f"{CATALOG_SITE}master/"
RELEASE_PREFIX = f"{CATALOG_SITE}release/"

# Possessive quantifiers prevent backtracking from matching part of the host as the path.
_SCHEME_AND_HOST = r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?+(?://[^/?#]*)?+"
_ANY_URL = (
    rf"(?Us)\A\s*+{_SCHEME_AND_HOST}"
    r"(?:[^?#]*?/(master/)(?:view/)?([0-9]+)|[^?#]*?/(release/)(?:view/)?([0-9]+))?.*"
)


def url_path(url: ColumnOrName) -> Column:
    """Trim the URL and strip its scheme, host, query and fragment. Any text is accepted."""
    return regexp_extract(cells.trim(url), rf"\A{_SCHEME_AND_HOST}([^?#]*)", 1)


def link_of(url: ColumnOrName) -> Column:
    """Return the canonical link for the first master in the URL path.

    Fall back to the first release, or to null if the path contains neither.
    """
    url = to_column(url)
    # Most URLs in an updated sheet are already canonical, so skip the regex for those.
    is_canonical = rtrim(url, lit(digits)).isin(
        MASTER_PREFIX, RELEASE_PREFIX
    ) & ~url.endswith("/")
    normalized = regexp_replace(url, _ANY_URL, f"{CATALOG_SITE}$1$2$3$4")
    return nullif(when(is_canonical, url).otherwise(normalized), lit(CATALOG_SITE))


def is_strict(url: ColumnOrName) -> Column:
    """Check whether the path is only master/N or release/N, as the catalog API requires."""
    return url_path(cells.stored(url)).rlike(r"\A/*(?:master|release)/[0-9]+/*\z")


def is_padded(url: ColumnOrName) -> Column:
    """Check whether the URL has leading or trailing whitespace."""
    return ~cells.trim(url).eqNullSafe(to_column(url))


def is_master(link: ColumnOrName) -> Column:
    """Check whether the link points to a master (a work) rather than a release (an edition)."""
    return to_column(link).startswith(MASTER_PREFIX)


def is_unrecognized_url(url: ColumnOrName, link: ColumnOrName) -> Column:
    """Check whether the URL is non-blank but has no canonical link."""
    return isnull(link) & ~cells.is_blank(url)


def master_link(master_id: ColumnOrName) -> Column:
    """Build the canonical link for a master id."""
    return concat(lit(MASTER_PREFIX), to_column(master_id).cast("string"))


def release_link(release_id: ColumnOrName) -> Column:
    """Build the canonical link for a release id."""
    return concat(lit(RELEASE_PREFIX), to_column(release_id).cast("string"))
