"""URL allow/block filtering by longest-match lookup in a broadcast trie.

The trie is keyed by host labels in reverse order, and any host node can have a subtree of path segments.
A lookup takes one step per label and segment regardless of the number of rules, and needs no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from parcelmood.llm.corpus import text_or_empty
from parcelmood.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Limit on the total pattern length per trie, equivalent to about 150 MB of worker memory.
MAX_TRIE_CHARACTERS = 4 * 2**20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Sentinel key for a host node's paths and a path node's rules. Labels and segments never contain a slash.
_PATH_ROOT_KEY = "/"
# Field order determines match precedence.
_MATCH_TYPE = pa.struct(
    {
        "labels": pa.int32(),
        "path_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)


@dataclass(frozen=True)
class Rule:
    """A verdict for a pattern like `example.org/es/`.

    It fits that host and all its subdomains, where the path starts with the pattern's. So `org/`
    needs a path, and `org` does not.
    """

    verdict: str
    pattern: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.pattern.partition("/")[0]:
            raise ValueError(
                f"A rule needs the verdict {ALLOW} or {BLOCK} and a host: {self}"
            )


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = ALLOW,
    max_trie_characters: int = MAX_TRIE_CHARACTERS,
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` columns, replacing any existing columns with those names.

    The host runs from the first `://` in `url` to `/`, `?` or `#`, with A-Z lowercased, and the path continues
    up to `?` or `#`. Both are empty if the URL is null or has no `://`. Matching rules are ranked by longest
    host, then longest path, then block over allow. If none matches, `rule` is null and the verdict is
    `default`. Rule sets larger than `max_trie_characters` are split into multiple tries, with one pass each.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    df = pages.drop("host", "path", "rule", "verdict").select(
        F.struct("*").alias("page"),
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        F.lit(None).cast(from_arrow_type(_MATCH_TYPE)).alias("best"),
    )
    for trie_index, trie in enumerate(build_tries(rules, max_trie_characters)):
        match = _match_column(pages.sparkSession.sparkContext.broadcast(trie))
        df = (materialize(df) if trie_index else df).withColumn(
            "best", F.greatest("best", match)
        )
    verdict = F.coalesce("best.verdict", F.lit(default))
    return df.select("page.*", "host", "path", "best.rule", verdict.alias("verdict"))


def build_tries(
    rules: Iterable[Rule], max_characters: int = MAX_TRIE_CHARACTERS
) -> Iterator[dict]:
    """Yield nested-dict tries covering all rules, starting a new trie when `max_characters` would be exceeded."""
    trie: dict = {}
    char_count = 0
    for rule in rules:
        if trie and char_count + len(rule.pattern) > max_characters:
            yield trie
            trie, char_count = {}, 0
        _insert_rule(trie, rule)
        char_count += len(rule.pattern)
    if trie:
        yield trie


def longest_match(trie: dict, host: str, path: str) -> tuple[int, int, str, str] | None:
    return max(_iter_matches(trie, host, path.split("/")), default=None)


def _insert_rule(trie: dict, rule: Rule) -> None:
    host, slash, rest = rule.pattern.partition("/")
    host = host.translate(_LOWERCASE_TABLE)
    path = slash + rest
    labels, (*segments, prefix) = host.split("."), path.split("/")
    node = trie
    # The text after a rule's last slash can match a segment prefix, so index these prefixes by length.
    for key in (
        *reversed(labels),
        _PATH_ROOT_KEY,
        *segments,
        _PATH_ROOT_KEY,
        len(prefix),
    ):
        node = node.setdefault(key, {})
    node[prefix] = max(
        node.get(prefix, ()), (len(labels), len(path), rule.verdict, host + path)
    )


def _iter_matches(
    trie: dict, host: str, segments: list[str]
) -> Iterator[tuple[int, int, str, str]]:
    host_node = trie
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            return
        node = host_node.get(_PATH_ROOT_KEY)
        for segment in segments:
            if node is None:
                break
            yield from filter(
                None,
                (
                    prefixes.get(segment[:length])
                    for length, prefixes in node.get(_PATH_ROOT_KEY, {}).items()
                ),
            )
            node = node.get(segment)


def _match_column(trie: Broadcast) -> Column:
    @F.arrow_udf(from_arrow_type(_MATCH_TYPE))
    def trie_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        root = trie.value
        return pa.array(
            [
                longest_match(root, *url)
                for url in zip(hosts.to_pylist(), paths.to_pylist())
            ],
            _MATCH_TYPE,
        )

    return trie_match("host", "path")
