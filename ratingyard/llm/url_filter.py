"""URL allowlists and blocklists, using a broadcast trie of reversed host labels and path segments."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    regexp_extract,
    translate,
    udf,
    when,
)

from ratingyard.llm.columns import unique_column_name, sanitize_text
from ratingyard.llm.side_tables import with_side_table_matches
from ratingyard.llm.tables import load_corpus_table

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"
STANDARD_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# A trie takes about 50 bytes of memory per rule character.
TRIE_CHARS = 4 * 2**20
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Matching rules are compared by these fields in order, and the greatest takes precedence.
_RuleMatch = tuple[int, int, bool, str]
_RULE_MATCH_TYPE = "struct<n_chars:int,n_labels:int,blocks:boolean,rule:string>"
# Sentinel keys for a host's path trie and a node's rules. Integers cannot collide with string keys.
_PATHS, _RULES = 0, 1


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    trie_chars: int = TRIE_CHARS,
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the best matching ``rule`` and its ``verdict``.

    The host follows the first ``://``, has A-Z lowercased and includes any port or user info. The
    path ends before ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    rule takes precedence; ties go to the rule with more host labels, then to a block rule. If none
    matches, the rule is null and the verdict is ``default``. A rule without a path matches every
    path, one without a host matches nothing, and any verdict other than ``allow`` blocks. Rule lists
    over ``trie_chars`` characters are split into multiple tries and searched sequentially.
    """
    url = sanitize_text("url")
    matches_col = unique_column_name(pages, "fits")
    host = translate(regexp_extract(url, HOST_AND_PATH, 1), CAPITALS, CAPITALS.lower())
    entries = rules.select(
        translate(sanitize_text("host"), CAPITALS, CAPITALS.lower()).alias("host"),
        sanitize_text("path").alias("path"),
        (~col("verdict").eqNullSafe(ALLOW)).alias("blocks"),
    ).filter(col("host") != "")

    def match_rules(partition: pa.Table) -> Column:
        trie = pages.sparkSession.sparkContext.broadcast(
            _build_trie(partition.to_pylist())
        )

        @udf(_RULE_MATCH_TYPE, useArrow=True)
        def find_longest_match(host: str, path: str) -> _RuleMatch | None:
            return max(_iter_matching_rules(trie.value, host, path), default=None)

        return array_compact(array(find_longest_match("host", "path")))

    parsed = pages.withColumns(
        {"host": host, "path": regexp_extract(url, HOST_AND_PATH, 2)}
    )
    n_chars = F.length("host") + F.length("path")
    matched = with_side_table_matches(
        parsed, matches_col, url, entries, n_chars, trie_chars, match_rules
    )
    best_match = array_max(matches_col)
    verdict = (
        when(best_match["blocks"], BLOCK)
        .when(~best_match["blocks"], ALLOW)
        .otherwise(default)
    )
    return matched.withColumns({"rule": best_match["rule"], "verdict": verdict}).drop(
        matches_col
    )


def _build_trie(rules: Iterable[dict]) -> dict:
    """Build a trie with each rule at its last complete path segment, keyed by the remaining text."""
    trie: dict = {}
    for rule in rules:
        labels = rule["host"].split(".")
        name = rule["host"] + rule["path"]
        *segments, segment_prefix = rule["path"].split("/")
        node = trie
        for key in (*reversed(labels), _PATHS, *segments, _RULES, len(segment_prefix)):
            node = node.setdefault(key, {})
        rule_match = (len(name), len(labels), rule["blocks"], name)
        node[segment_prefix] = max(rule_match, node.get(segment_prefix, rule_match))
    return trie


def _iter_matching_rules(trie: dict, host: str, path: str) -> Iterator[_RuleMatch]:
    segments = path.split("/")
    for host_node in _descend(trie, host.split(".")[::-1]):
        for path_node, segment in zip(
            _descend(host_node.get(_PATHS, {}), segments), segments
        ):
            for length, rules in path_node.get(_RULES, {}).items():
                if segment[:length] in rules:
                    yield rules[segment[:length]]


def _descend(node: dict, keys: Sequence[str]) -> Iterator[dict]:
    yield node
    for key in keys:
        if key not in node:
            return
        node = node[key]
        yield node


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under the standard rules. Pages matching no rule are allowed."""
    pages = load_corpus_table(spark, data_dir, "pages")
    verdicts = judge_urls(
        pages, spark.createDataFrame(list(STANDARD_RULES), RULES_SCHEMA)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, STANDARD_RULES))}),
split AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '{HOST_AND_PATH}', 1),
                     '{CAPITALS}', '{CAPITALS.lower()}') AS host,
           regexp_extract(coalesce(url, ''), '{HOST_AND_PATH}', 2) AS path
    FROM pages
)
SELECT page_id, s.host, s.path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM split s LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict FROM rules r
    WHERE ends_with('.' || s.host, '.' || r.host) AND starts_with(s.path, r.path)
    ORDER BY length(r.host || r.path) DESC LIMIT 1
) best ON true
"""
