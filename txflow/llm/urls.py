"""Allow and block rules for URLs, all applied in one pass by a bit-parallel automaton."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
)

from txflow.llm.batches import apply_in_slices, to_struct_array
from txflow.llm.documents import lower_ascii, text_or_empty
from txflow.llm.shift_and import GlobAutomaton

Verdict = Literal["allow", "block"]

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USER_DOT_OR_PORT = r"(?s)\A.*@|\.?(:[0-9]*)?\z"


class UrlRule(NamedTuple):
    """A rule matching a host, including its subdomains, and the path prefix `path`.

    Both support wildcards: ``?`` matches one character and ``*`` matches any sequence without a
    slash. In the path, ``**`` matches any sequence, including slashes.
    """

    verdict: Verdict
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.org/ads/``."""
        return self.host + self.path


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    default: Verdict = "allow",
    bare_host: bool = True,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matching ``rule`` and its ``verdict`` per row.

    The host follows the first ``://``, with ASCII letters lowercased. `bare_host` also strips user
    info, the port and a trailing dot. The path extends from the host to the query or fragment. The
    longest matching rule takes precedence; ties go to block rules, then are broken by name. If no
    rule matches, the rule is null and the verdict is `default`.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows and null ids are
    preserved. Other columns are ignored, and empty input produces empty output. Does not shuffle.
    """
    if {default, *(rule.verdict for rule in rules)} - {"allow", "block"}:
        raise ValueError("a verdict must be 'allow' or 'block'")
    url = make_valid_utf8(text_or_empty(url_col))
    host = lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1))
    parsed = pages.select(
        col(id_col).alias("page_id"),
        (regexp_replace(host, _USER_DOT_OR_PORT, "") if bare_host else host).alias(
            "host"
        ),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    evaluated = parsed.withColumn(
        "judged", _match_rules(concat("host", "path"), rules, default)
    )
    return evaluated.select(*parsed.columns, "judged.*")


def _match_rules(
    canonical_url: Column, rules: Sequence[UrlRule], default: Verdict
) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    automaton = GlobAutomaton(
        [
            f"{subdomain_glob}{rule.host.encode().lower().decode()}{path_glob}"
            for rule in sorted_rules
            for subdomain_glob in ("", "*.")
            for path_glob in _path_globs(rule)
        ]
    )
    rule_by_glob = [
        rule for rule in sorted_rules for _ in range(2 * len(_path_globs(rule)))
    ]
    names = pa.array([None, *(rule.name for rule in rule_by_glob)], pa.string())
    verdicts = pa.array([default, *(rule.verdict for rule in rule_by_glob)])

    def match_urls(urls: pa.Array) -> pa.Array:
        match_idx = automaton.first_matches(urls) + 1
        return to_struct_array(
            rule=names.take(match_idx), verdict=verdicts.take(match_idx)
        )

    return arrow_udf(apply_in_slices(match_urls), "rule string, verdict string")(
        canonical_url
    )


def _path_globs(rule: UrlRule) -> tuple[str, ...]:
    if "/" in rule.host or rule.path[:1] not in ("", "/"):
        raise ValueError(f"{rule}: the path must start at the first slash")
    return (f"{rule.path}**",) if rule.path else ("", "/**")
