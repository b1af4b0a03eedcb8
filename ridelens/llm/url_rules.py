"""Allow and block web pages by host and path rules."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# First "://", then the host up to "/", "?", "#" or the end, then the path up to "?", "#" or the end.
URL_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}

# Rules are held by every task, so their number is bounded.
MAX_RULES = 1_000_000


def build_trie(rules) -> dict:
    """A trie of ``(verdict, host, path)`` rules over reversed host labels, then path segments.

    A segment is a node only if a slash follows it; what a rule's path has
    after its last slash is kept at its node and matched as a prefix.  For one
    host and path given as both, block wins.
    """
    root: dict = {}
    for verdict, host, path in rules:
        node = root
        for label in reversed(host.translate(ASCII_LOWER).split(".")):
            node = node.setdefault(("host", label), {})
        *segments, rest = path.split("/")
        for segment in segments:
            node = node.setdefault(("path", segment), {})
        ends = node.setdefault("ends", {})
        if ends.get(rest, ("", ""))[1] != "block":
            ends[rest] = (host + path, verdict)
    return root


def longest_rule(trie: dict, host: str, path: str):
    """``(rule, verdict)`` of the longest rule that fits, or None."""
    best = None
    segments = path.split("/")
    at = trie
    for label in reversed(host.split(".")):
        at = at.get(("host", label))
        if at is None:
            break
        node, used = at, 0
        for segment in [*segments[:-1], None]:
            for rest, found in node.get("ends", {}).items():
                if path.startswith(rest, used) and (best is None or len(found[0]) > len(best[0])):
                    best = found
            if segment is None or (node := node.get(("path", segment))) is None:
                break
            used += len(segment) + 1
    return best


def judge_urls(spark: SparkSession, url, rules, otherwise: str = "allow") -> Column:
    """A struct column ``host, path, rule, verdict`` for a column of urls.

    A rule fits its host and all subdomains if the url's path starts with the
    rule's path.  The longest fitting rule decides; with none, ``rule`` is null
    and the verdict is ``otherwise``.  A null url, or one without ``://``, has
    an empty host and path.  The trie is sent to each executor once; more than
    ``MAX_RULES`` rules are refused.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be held by every task")
    trie = spark.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(urls: pd.Series) -> pd.DataFrame:
        out = []
        for text in urls:
            found = URL_PARTS.search(text) if text else None
            host, path = (found[1].translate(ASCII_LOWER), found[2]) if found else ("", "")
            out.append((host, path, *(longest_rule(trie.value, host, path) or (None, otherwise))))
        return pd.DataFrame(out, columns=["host", "path", "rule", "verdict"], dtype=object)

    return judged(url)
