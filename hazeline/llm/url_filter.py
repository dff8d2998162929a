"""Classify URLs by host and path rules, falling back to a weighted vocabulary when no rule matches.

Small rule sets compile to a single expression and need no shuffle. A blocklist of any size can be passed as a
DataFrame and is applied with a join.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Mapping
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import as_text, chunked_arrow_udf
from hazeline.llm.url_terms import SOFT_TERMS, STRICT_TERMS
from hazeline.operators.joins import lookup_join, sparse_left_join
from hazeline.storage import materialize
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Maximum number of labels in a domain name, and therefore in a rule.
_MAX_LABELS = 127
_SEPARATORS = re.compile(r"[\W_]+")


class UrlRule(NamedTuple):
    """Allows or blocks a host and its subdomains when the URL path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule] | DataFrame = (),
    *,
    strict_terms: Iterable[str] = STRICT_TERMS,
    soft_terms: Mapping[float, Iterable[str]] = SOFT_TERMS,
    soft_limit: float = 2.0,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``strict_hits``, ``soft_hits`` and ``soft_weight``.

    The host follows the first ``://`` and has A-Z lowercased; a null URL or one without ``://`` has an empty host
    and path. The longest matching rule determines ``allow`` or ``block``, with ``block`` winning ties. If no rule
    matches, a URL is blocked when it contains a strict term, or two or more distinct soft terms whose weights sum to
    at least ``soft_limit``. ``soft_terms`` maps each weight to its terms. Null URLs match no terms and are allowed.
    URLs are never truncated. A ``rules`` DataFrame has the fields of :class:`UrlRule`; rules with nulls are ignored.
    """
    url = as_text(url_col)
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    automaton = _build_automaton(strict_terms, soft_terms)
    hits = chunked_arrow_udf(
        lambda urls: [_match_terms(automaton, raw_url) for raw_url in urls.to_pylist()],
        "struct<strict_hits: array<string>, soft_hits: array<string>, soft_weight: double>",
    )(url)
    hit_cols = {
        name: hits[name] for name in ("strict_hits", "soft_hits", "soft_weight")
    }
    scanned = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH, 2), **hit_cols}
    )

    if isinstance(rules, DataFrame):
        matched_rules = _join_longest_rules(scanned.select("host", "path"), rules)
        scanned = sparse_left_join(
            scanned.drop("rule"), matched_rules, ["host", "path"]
        )
        rule = F.col("rule")
    else:
        rule = _match_longest_rule(rules, F.col("host"), F.col("path"))
    blocked_by_terms = (F.size("strict_hits") > 0) | (F.size("soft_hits") > 1) & (
        F.col("soft_weight") >= soft_limit
    )
    verdict = F.coalesce(
        rule["verdict"], F.when(blocked_by_terms, "block").otherwise("allow")
    )
    return scanned.withColumns({"rule": rule["name"], "verdict": verdict})


def _match_longest_rule(rules: Iterable[UrlRule], host: Column, path: Column) -> Column:
    rule_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block: {rule}")
        domain = rule.host.lower()
        is_match = ((host == domain) | host.endswith("." + domain)) & path.startswith(
            rule.path
        )
        result = F.struct(
            F.lit(domain + rule.path).alias("name"),
            F.lit(rule.verdict).alias("verdict"),
        )
        rule_exprs.append(F.when(is_match, result))
    return F.coalesce(
        *rule_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _join_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` for each host and path that has a match.

    Each URL is expanded to its host and parent domains, then joined on its path truncated to each prefix length in
    that domain's rules. This takes only a few lookups per URL, even for domains with very many rules.
    """
    rules = rules.select(
        "verdict", F.lower("host").alias("domain"), F.col("path").alias("prefix")
    ).dropna()
    if invalid_rule := rules.filter("verdict NOT IN ('allow', 'block')").first():
        raise ValueError(f"a rule must allow or block: {invalid_rule}")
    rules = materialize(
        rules.groupBy("domain", "prefix").agg(F.max("verdict").alias("verdict"))
    )
    prefix_lengths = materialize(
        rules.select("domain", F.length("prefix").alias("length")).distinct()
    )

    n_labels = f"least(regexp_count(host, '[.]') + 1, {_MAX_LABELS})"
    domains = F.expr(
        f"transform(sequence(1, {n_labels}), n -> substring_index(host, '.', -n))"
    )
    candidates = lookup_join(
        urls.distinct().withColumn("domain", F.explode(domains)),
        prefix_lengths,
        ["domain"],
    )
    matches = lookup_join(
        candidates.withColumn("prefix", F.left("path", "length")),
        rules,
        ["domain", "prefix"],
    )
    name = F.concat("domain", "prefix")
    rank_key = F.struct(
        F.length(name).alias("length"), "verdict", "domain", name.alias("name")
    )
    return materialize(
        matches.groupBy("host", "path").agg(F.max(rank_key).alias("rule"))
    )


def _build_automaton(
    strict_terms: Iterable[str], soft_terms: Mapping[float, Iterable[str]]
) -> ahocorasick.Automaton:
    """Build a single Aho-Corasick automaton for all terms. Strict terms have a weight of ``None``."""
    automaton = ahocorasick.Automaton()
    for weight, terms in [*sorted(soft_terms.items()), (None, strict_terms)]:
        for term in map(_normalize_text, terms):
            automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    return automaton


def _match_terms(
    automaton: ahocorasick.Automaton, url: str
) -> tuple[list[str], list[str], float]:
    """Match terms with no adjacent letters: "casino" matches "casino777", but "sex" does not match "essex"."""
    text = f" {_normalize_text(url)} "
    weights = {
        term: weight
        for last_index, (term, weight) in (
            automaton.iter(text) if len(automaton) else ()
        )
        if not (
            text[last_index - len(term)].isalpha() or text[last_index + 1].isalpha()
        )
    }
    soft_weights = {
        term: weight for term, weight in weights.items() if weight is not None
    }
    return (
        sorted(weights.keys() - soft_weights.keys()),
        sorted(soft_weights),
        math.fsum(soft_weights.values()),
    )


def _normalize_text(text: str) -> str:
    """Percent-decode and case-fold the text, collapsing each run of punctuation into a single space."""
    return _SEPARATORS.sub(" ", unquote(text).casefold()).strip()
