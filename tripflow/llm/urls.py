"""URL parsing, link extraction and allow/block rules, using built-in Spark functions only."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

_ANCHOR_HOST = r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:[a-z][a-z0-9+.-]*+:)?//([^/?#"'\s<>]++)"""


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, with ``path`` as a path prefix."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.net/en/``."""
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Like ``url_path``, returns an empty string if the URL is null or has no ``://``.
    """
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def linked_hosts(html: Column) -> Column:
    """Extract the distinct hosts from a page's anchor tags, ignoring relative links."""
    hosts = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(_ANCHOR_HOST), 1)
    return F.array_distinct(F.transform(hosts, _ascii_lower))


def parent_domain(host: Column) -> Column:
    """Strip the host's first label; return null for an IP address or fewer than three labels."""
    parent = F.regexp_extract(host, r"^[^.]+\.([^.]+\..*[^0-9.:].*)$", 1)
    return F.nullif(parent, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches.

    Ties are broken by longest host, then by preferring block over allow.
    """

    def match_rule(rule: UrlRule) -> Column:
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        result = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & path.startswith(rule.path), result)

    ranked_rules = sorted(
        rules, key=lambda r: (-len(r.name), -len(r.host), r.verdict != BLOCK)
    )
    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(*map(match_rule, ranked_rules), no_match)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
