"""Allow and block rules for web addresses, looked up in a trie.

A rule is a host and a path prefix, written ``host/path``.  It fits the host itself and every
subdomain.  The trie branches on host labels from the right (``org``, ``example``), then on whole
path segments; the rest of a rule's path after its last ``/`` may match the beginning of a segment.
Among the rules that fit, the one with the longest host wins, then the one with the longest path.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
PATHS = "/"  # the key, in a host's node, of the node of its path rules; no label holds a slash
RULES = ""  # the key of the rules that end in a node, by what they ask of the next segment


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """The trie of (verdict, ``host/path``) rules; of equal rules that disagree, block holds."""
    root: dict = {}
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK) or "/" not in rule or rule.startswith("/"):
            raise ValueError(f"not a rule: {verdict} {rule!r}")
        host, _, path = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(PATHS, {})
        *segments, rest = path.split("/")
        for segment in segments:
            node = node.setdefault(f"{segment}/", {})
        ends = node.setdefault(RULES, {})
        if ends.get(rest, ("", ALLOW))[1] == ALLOW:
            ends[rest] = (rule, verdict)
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The (rule, verdict) that decides ``host`` and ``path`` (which starts with ``/``), if any."""
    nodes, node = [], trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if PATHS in node:
            nodes.append(node[PATHS])
    for node in reversed(nodes):
        if best := _longest_path(node, path):
            return best
    return None


def _longest_path(node: dict, path: str) -> tuple[str, str] | None:
    best = None
    segments = path[1:].split("/") if path.startswith("/") else []
    for i, segment in enumerate(segments):
        ends = node.get(RULES, {})
        fitting = [rest for rest in ends if segment.startswith(rest)]
        if fitting:
            best = ends[max(fitting, key=len)]
        if i == len(segments) - 1 or f"{segment}/" not in node:
            break
        node = node[f"{segment}/"]
    return best


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of an address; both empty if it is null or has no ``://``.

    The host is what stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
    in lower case; the path goes on from there to the next ``?`` or ``#``.
    """
    at = F.locate("://", url)
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = ALLOW, max_trie_rules: int = 200_000
) -> DataFrame:
    """The verdict on the ``url`` of every row of ``pages``.

    Where no rule fits, ``rule`` is null and ``default`` holds.  Of ``pages`` only ``page_id`` and
    ``url`` are read.  Up to ``max_trie_rules`` rules travel to the tasks as a trie; a longer list
    is joined with the addresses instead, with the same result.

    Returns page_id, host, path, rule, verdict.
    """
    rules = list(rules)
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    match = _match_by_trie if len(rules) <= max_trie_rules else _match_by_join
    found = match(urls, rules)
    return found.select(
        "page_id", "host", "path", "match.rule", F.coalesce("match.verdict", F.lit(default)).alias("verdict")
    )


def _match_by_trie(urls: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    trie = urls.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def match(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [longest_match(trie.value, host, path) or (None, None) for host, path in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    return urls.withColumn("match", match("host", "path"))


def _match_by_join(urls: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Join every host suffix of an address with the rules for it, and keep the longest that fits."""
    table = urls.sparkSession.createDataFrame(rules, "verdict string, rule string").select(
        F.lower(F.substring_index("rule", "/", 1)).alias("suffix"),
        F.expr("substr(rule, locate('/', rule))").alias("prefix"),
        "rule",
        "verdict",
    )
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    distinct = urls.select("host", "path").distinct()
    fitting = (
        distinct.withColumn("suffix", F.explode(suffixes))
        .join(table, "suffix")
        .where(F.startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("suffix"), F.length("prefix"), "verdict", "rule")).alias("match"))
    )
    return urls.join(fitting, ["host", "path"], "left")
