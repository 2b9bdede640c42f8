"""URL filters: many pattern rules, of which each address runs only the few that could fit.

A rule is a host and the start of a path, such as ``example.org/news/``; it fits that host
and its subdomains, and ``*`` stands for any characters.  Every rule is filed under its
rarest literal token, counted over all addresses.  The tokens of an address fetch the
rules filed under them, and only these run as regular expressions; so the work per
address hardly depends on the number of rules.  Lists of rules may be tables: see ``listed``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.operators.lookups import small_side

_TOKEN = re.compile(r"[A-Za-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for the addresses that ``pattern`` fits; of those in force, the longest wins."""

    verdict: str
    pattern: str

    def regex(self) -> re.Pattern:
        """For an address without its scheme.  A rule without ``/`` may end inside the host name."""
        return re.compile(r"(?:[^/?#]*\.)?" + ".*".join(map(re.escape, self.pattern.split("*"))), re.DOTALL)

    def tokens(self) -> set[str]:
        """Tokens that every fitting address has as a whole: those that the pattern itself ends."""
        return {m[0] for m in _TOKEN.finditer(self.pattern) if self.pattern[m.end() : m.end() + 1] not in ("", "*") and self.pattern[m.start() - 1 : m.start()] != "*"}


#: What a site owner decides about parts of the web.
SITE_RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)
#: For addresses without such a rule: hosts named like shops for pills, bets, clicks or copies, and pages without text.
SPAM_RULES = tuple(
    Rule("block", pattern)
    for pattern in (
        "cheap-pills.*", "online-pharmacy.*", "casino-*", "free-slots.*", "sports-bets.*", "spam-*", "click-farm.*",
        "link-farm.*", "replica-watches.*", "payday-loans.*", "adult-*", "xxx-*", "free-download-*",
        "*/login/", "*/signin/", "*/cart/", "*/checkout/", "*/wp-admin/", "*/cgi-bin/", "*/wp-login.php?",
    )
)


def address_parts(url: Column) -> dict[str, Column]:
    """``host`` (A-Z in lower case), ``path`` and ``address`` (all after the scheme); empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$", i), F.lit(""))
    host = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return {"host": host, "path": part(2), "address": F.concat(host, part(2), part(3))}


def listed(table: DataFrame) -> tuple[Rule, ...]:
    """The rules of a table with columns ``verdict`` (``allow`` or ``block``) and ``pattern``.

    Repeated rows count once.  Rows with a null, an empty pattern or another verdict are no rules.
    Tasks hold the whole list, so it should be one that people maintain, not one row per page.
    """
    rows = table.where("verdict in ('allow', 'block') and pattern <> ''").select("verdict", "pattern").distinct()
    return tuple(Rule(*row) for row in sorted(map(tuple, rows.collect())))


def filed(rules: Iterable[Rule], counts: dict[str, int]) -> dict[str, list[Rule]]:
    """The rules under their rarest token; those without a token under the empty string."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default="")].append(rule)
    return dict(index)


def token_counts(addresses: DataFrame, wanted: Iterable[str]) -> dict[str, int]:
    """In how many addresses each of the ``wanted`` tokens occurs; those that never do are missing."""
    tokens = addresses.select(F.explode(F.array_distinct(F.regexp_extract_all("address", F.lit("([A-Za-z0-9]+)"), 1))).alias("token"))
    known = addresses.sparkSession.createDataFrame(pd.DataFrame({"token": sorted(wanted)}, dtype=object), "token string")
    return dict(tokens.join(small_side(known), "token").groupBy("token").count().collect())


def judge_urls(pages: DataFrame, site_rules: Iterable[Rule] = SITE_RULES, other_rules: Iterable[Rule] = SPAM_RULES) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, other_rule``.

    ``rule`` is the longest fitting one of ``site_rules``, whose verdict holds.  Without
    any, the longest fitting one of ``other_rules`` decides; without that too, the page is
    allowed.  Null urls and urls without ``://`` have an empty host and path and no rule.
    Repeated pages each get their row.
    """
    site, other = frozenset(site_rules), frozenset(other_rules)
    rules = sorted(site | other, key=lambda r: (r.pattern, r.verdict))
    parts = address_parts(F.col("url"))
    addresses = pages.select("page_id", *(column.alias(name) for name, column in parts.items()))
    index = filed(rules, token_counts(addresses, set().union(*(r.tokens() for r in rules))))

    @F.pandas_udf("rule string, site_verdict string, other_rule string, other_verdict string")
    def look_up(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        regex = cache(Rule.regex)  # most rules of a long list are never tried
        longest = lambda rules: max(rules, key=lambda r: (len(r.pattern), r.pattern, r.verdict), default=None)
        for addresses in series:
            rows = []
            for address in addresses:
                fitting = [r for t in {"", *_TOKEN.findall(address)} for r in index.get(t, ()) if regex(r).match(address)]
                best = (longest(r for r in fitting if r in site), longest(r for r in fitting if r not in site))
                rows.append([y for r in best for y in ((r.pattern, r.verdict) if r else (None, None))])
            yield pd.DataFrame(rows, columns=["rule", "site_verdict", "other_rule", "other_verdict"], dtype=object)

    judged = addresses.withColumn("found", look_up("address"))
    verdict = F.coalesce("found.site_verdict", "found.other_verdict", F.lit("allow"))
    return judged.select("page_id", "host", "path", "found.rule", verdict.alias("verdict"), "found.other_rule")
