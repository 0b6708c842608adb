"""URL allowlist and blocklist matching using a broadcast trie."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.columns import text_or_empty
from shoptrail.workspace import ship_library

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# A matching rule as (length, host length, verdict, text). The largest tuple wins, and block sorts after allow.
Match = tuple[int, int, str, str]
_MATCH_TYPE = pa.struct(
    [
        ("length", pa.int32()),
        ("host", pa.int32()),
        ("verdict", pa.string()),
        ("rule", pa.string()),
    ]
)


@dataclass(slots=True)
class _Node:
    """Trie node for a host label or path segment. Neither can contain ``/``, so that key separates host from path."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    # Rules that end at this node, keyed by the required prefix of the URL's next path segment.
    endings: dict[str, Match] = field(default_factory=dict)


class RuleTrie:
    """Trie of URL rules, indexed by reversed host labels and then by path segments."""

    def __init__(self, rules: Iterable[tuple[str, str]] = ()):
        self._root = _Node()
        self.characters = 0
        for verdict, rule in rules:
            self.add(verdict, rule)

    def add(self, verdict: str, rule: str) -> None:
        """Insert a rule such as ``example.org`` or ``example.org/docs/``."""
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}")
        host, slash, rest = rule.partition("/")
        host = host.encode().lower().decode()
        path = slash + rest
        *segments, last_segment = path.split("/")
        node = self._root
        for key in [*reversed(host.split(".")), "/", *segments]:
            node = node.children.setdefault(key, _Node())
        match = (len(rule), len(host), verdict, host + path)
        node.endings[last_segment] = max(match, node.endings.get(last_segment, match))
        self.characters += len(rule)

    def longest_match(self, host: str, path: str) -> Match | None:
        """Return the highest-precedence rule matching the host and path, or ``None`` if no rule matches."""
        return max(self._matches(host, path.split("/")), default=None)

    def _matches(self, host: str, segments: list[str]) -> Iterator[Match]:
        host_node = self._root
        for label in reversed(host.split(".")):
            host_node = host_node.children.get(label)
            if host_node is None:
                return
            path_node = host_node.children.get("/")
            for segment in segments:
                if path_node is None:
                    break
                yield from _match_segment_prefixes(segment, path_node.endings)
                path_node = path_node.children.get(segment)


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]],
    default: str = ALLOW,
    max_trie_chars: int = 4_000_000,
) -> DataFrame:
    """Match the ``url`` column against the rules and add ``host``, ``path``, ``rule`` and ``verdict`` columns.

    ``rules`` are ``(verdict, host + path)`` pairs. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest rule wins, with ties going to the longer host, then ``block``.
    If no rule matches the URL as written, ``rule`` is null and the verdict comes from the normalized URL
    (userinfo, port and trailing dot removed, empty path replaced with ``/``), so these variants cannot
    bypass a rule. If that has no match either, the verdict is ``default``. Each broadcast trie holds up to
    roughly ``max_trie_chars`` characters of rules; longer lists are split across several tries, and the
    best match overall wins.

    A null URL, or one without ``://``, has an empty host and path. Rows are evaluated independently and
    duplicates are preserved. Existing columns with the four output names are overwritten; others are kept.
    """
    spark = pages.sparkSession
    ship_library(spark)
    lookup_udfs = [
        _lookup(spark.sparkContext.broadcast(trie))
        for trie in _build_bounded_tries(rules, max_trie_chars)
    ]

    def find_best_match(host: Column, path: Column) -> Column:
        return F.array_max(
            F.array(*(lookup_udf(host, path) for lookup_udf in lookup_udfs))
        )

    url = text_or_empty("url")
    host = F.translate(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), _UPPER, _LOWER)
    parsed = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )
    host, path = F.col("host"), F.col("path")
    normalized_host = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(:[0-9]*+)?\z", ""
    )
    normalized_path = F.when(path == "", "/").otherwise(path)
    matched = parsed.withColumns(
        {
            "rule": find_best_match(host, path),
            "verdict": find_best_match(normalized_host, normalized_path).verdict,
        }
    )
    verdict = F.coalesce("rule.verdict", "verdict", F.lit(default))
    return matched.withColumns({"rule": F.col("rule.rule"), "verdict": verdict})


def _build_bounded_tries(
    rules: Iterable[tuple[str, str]], max_chars: int
) -> Iterator[RuleTrie]:
    trie = RuleTrie()
    for verdict, rule in rules:
        if trie.characters >= max_chars:
            yield trie
            trie = RuleTrie()
        trie.add(verdict, rule)
    yield trie


def _lookup(trie: Broadcast) -> Callable[[Column, Column], Column]:
    @F.arrow_udf("length int, host int, verdict string, rule string")
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            list(map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist())),
            _MATCH_TYPE,
        )

    return longest_match


def _match_segment_prefixes(
    segment: str, rules_by_prefix: dict[str, Match]
) -> Iterator[Match]:
    """Return the rules keyed by a prefix of ``segment``, scanning the rules or the prefixes, whichever are fewer."""
    if len(rules_by_prefix) <= len(segment):
        return (
            match
            for prefix, match in rules_by_prefix.items()
            if segment.startswith(prefix)
        )
    return filter(
        None,
        (rules_by_prefix.get(segment[:length]) for length in range(len(segment) + 1)),
    )
