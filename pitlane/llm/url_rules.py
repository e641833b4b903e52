"""Allow and block rules for page addresses, found through their rarest literal token.

A rule names a host, with its subdomains, and the start of a path.  ``*`` stands for any
characters, and a final ``$`` for the end of the path.  Each rule is filed under
the whole token of it that is rarest in the addresses to judge, so an address
fetches few rules and only those run.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[^./?#:@]+")


@dataclass(frozen=True)
class Rule:
    """``tokens`` are whole tokens of every address that fits; without any, the rule runs on every address."""

    verdict: str
    text: str
    pattern: str
    tokens: tuple[str, ...]
    wild: bool


def lower_ascii(text: str) -> str:
    return "".join(c.lower() if c < "\x80" else c for c in text)


def address_rule(verdict: str, text: str) -> Rule:
    """The rule that ``text`` states: ``host``, ``host/start-of-path``, or either with ``*`` and a final ``$``."""
    host, slash, path = text.removesuffix("$").partition("/")
    closed = not slash or text.endswith("$")  # nothing may follow the last token
    any_of = lambda part, gap: gap.join(map(re.escape, part.split("*")))
    end = r"\Z" if text.endswith("$") else "" if slash else r"(?=/|\Z)"
    address = lower_ascii(host) + slash + path
    whole = [t[0] for t in TOKEN.finditer(address) if "*" not in t[0] and (closed or t.end() < len(address))]
    pattern = rf"(?:[^/]*\.)?{any_of(lower_ascii(host), '[^/]*')}{slash}{any_of(path, '.*')}{end}"
    return Rule(verdict, text, pattern, tuple(whole), "*" in text or text.endswith("$"))


def rules_of(table: DataFrame) -> tuple[Rule, ...]:
    """The rules of a table with the columns ``verdict`` (allow or block) and ``address``.

    Repeated rows count once.  Rows without an address are left out; any other
    verdict is an error.  Every worker holds all rules, so the table must fit in
    its memory; a million rules take about a gigabyte.
    """
    rows = table.select("verdict", "address").where("address is not null and address != ''").distinct().collect()
    if wrong := {r["verdict"] for r in rows} - {"allow", "block"}:
        raise ValueError(f"verdicts are allow or block, not {wrong}")
    return tuple(address_rule(*r) for r in sorted(rows))


DEFAULT_RULES = (
    address_rule("allow", "org/"),
    address_rule("block", "example.org/es/"),
    address_rule("block", "example.org/en/1"),
    address_rule("allow", "com/fr/"),
    address_rule("block", "com/de/"),
    # Pages without prose: forms, shopping carts, result lists and files.
    *(address_rule("block", f"*/{path}") for path in (
        "login$", "*/login$", "signup$", "*/signup$", "cart/", "checkout/", "search/", "wp-admin/", "cgi-bin/",
        "*.jpg$", "*.png$", "*.gif$", "*.css$", "*.js$", "*.zip$", "*.exe$", "*.mp4$")),
)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address; both empty for NULL or without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return lower_ascii(host), slash + path


def token_counts(urls: DataFrame, rules: tuple[Rule, ...]) -> dict[str, int]:
    """How many addresses hold each token that a rule has; tokens that none holds are left out."""
    wanted = sorted({t for rule in rules for t in rule.tokens})
    if not wanted:
        return {}
    known = urls.sparkSession.createDataFrame(pd.DataFrame({"token": wanted}), "token string")
    parts = urls.select(F.explode(F.array_distinct(F.split("url", r"[./?#:@]+"))).alias("token"))
    found = parts.join(F.broadcast(known), "token", "left_semi")  # every worker holds the rules anyway
    return {r[0]: r[1] for r in found.groupBy("token").count().collect()}


def judge(pages: DataFrame, column: str, rules: tuple[Rule, ...] = DEFAULT_RULES, default: str = "allow") -> DataFrame:
    """``pages`` with a struct ``host, path, rule, verdict, pattern`` in ``column``, judged by ``url``.

    Of the rules without wildcards that fit, the longest decides and is named in
    ``rule``.  Where none fits, the longest fitting one with wildcards does, named
    in ``pattern``.  Of equally long ones, a blocking one wins.  An address that no
    rule fits gets ``default``, and so does NULL or text without ``://``.
    """
    counts = token_counts(pages, rules)
    index: defaultdict[str | None, list[Rule]] = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=None)].append(rule)
    index = dict(index)

    @F.pandas_udf("host string, path string, rule string, verdict string, pattern string")
    def verdicts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compiled = functools.cache(lambda pattern: re.compile(pattern, re.DOTALL))
        for urls in batches:
            out = []
            for url in urls:
                host, path = split_url(url)
                fetched = [r for t in {None, *TOKEN.findall(host + path)} for r in index.get(t, ())] if host else []
                fits = [r for r in fetched if compiled(r.pattern).match(host + path)]
                best = max(fits, key=lambda r: (not r.wild, len(r.text), r.verdict, r.text), default=None)
                named = (None, None) if best is None else (None, best.text) if best.wild else (best.text, None)
                out.append((host, path, named[0], best.verdict if best else default, named[1]))
            yield pd.DataFrame(out, columns=["host", "path", "rule", "verdict", "pattern"], dtype=object)

    return pages.withColumn(column, verdicts.asNondeterministic()("url"))
