"""Allowing and blocking URLs by host and path rules, with built-in functions only.

With its labels reversed, a domain is a prefix of all its subdomains: `org.example.` starts
`org.example.www.`. One range join thus finds the nested rule hosts above each URL. A second one,
on those keys followed by the path, finds their rules that fit. The rules are a table of any size.
"""

from pyspark.sql import DataFrame

from dwellwatch.functions.sql import aggregate, literal
from dwellwatch.llm.corpus import ascii_lower
from dwellwatch.llm.prefix_join import prefix_join
from dwellwatch.sources.scratch import checkpoint

_HOST_AND_PATH_PATTERN = literal("://([^/?#]*)([^?#]*)")
_HOST_CLEANUP_PATTERN = literal(r"(?s)^.*@|\.?(:\d*)?\z")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", bare_hosts: bool = True
) -> DataFrame:
    """Per page: `page_id, url, host, path, rule, verdict`.

    `rules` has `host, path, verdict`. A rule fits its host and all subdomains, if the URL's path
    starts with its own. The longest rule wins; among equally long ones the longer host does, and
    then `block`. Hosts ignore the case of A to Z; paths are compared as they are. `bare_hosts`
    first strips a user name, port and final dot, which would otherwise get a URL past its rules.

    A URL that no rule fits gets `default`. One that is null or lacks `://` has an empty host and
    path, and a URL without a host is blocked. Rules without a host or verdict are ignored, and a
    null rule path fits every path. Rows equal in `page_id` and `url` give one row, null ids
    included. URLs of any length are compared whole. Other columns are ignored; no rows give no rows.
    """
    host = ascii_lower(
        f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH_PATTERN}, 1)"
    )
    if bare_hosts:
        host = f"regexp_replace({host}, {_HOST_CLEANUP_PATTERN}, '')"
    path = f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH_PATTERN}, 2)"
    urls = pages.selectExpr("page_id", "url", f"{host} AS host", f"{path} AS path")
    rules = rules.where("host != '' AND verdict IS NOT NULL").selectExpr(
        f"{ascii_lower('host')} AS host", "coalesce(path, '') AS path", "verdict"
    )

    domain = "array_join(reverse(split(host, '[.]')), '.') || '.'"
    under_domains = prefix_join(
        urls.selectExpr(f"{domain} AS key", "struct(*) AS probe"),
        rules.selectExpr(f"{domain} AS key")
        .distinct()
        .selectExpr("key", "key AS prefix"),
    )
    # No host holds a slash, so it keeps a domain's paths apart from its subdomains.
    fitting = prefix_join(
        checkpoint(under_domains).selectExpr(
            "coalesce(prefix || '/' || probe.path, '') AS key", "probe"
        ),
        rules.selectExpr(
            f"{domain} || '/' || path AS key",
            "struct(length(host || path), length(host), verdict = 'block', verdict, host || path AS rule) AS prefix",
        ).distinct(),
    )
    return aggregate(fitting, ["probe"], "max(prefix) AS winner").selectExpr(
        "probe.*",
        "winner.rule",
        f"coalesce(winner.verdict, if(probe.host = '', 'block', {literal(default)})) AS verdict",
    )
