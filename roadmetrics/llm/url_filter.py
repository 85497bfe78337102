"""URL filtering by allow and block rules, falling back to a weighted vocabulary when no rule matches.

An Aho-Corasick automaton finds all vocabulary terms in a single pass over each URL. No shuffle is
required.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_extract,
    struct,
    translate,
)

from roadmetrics.llm.batches import arrow_schema, passthrough_columns, texts_of

ALLOW, BLOCK = "allow", "block"

# Starter vocabulary for adult, gambling and spam sites. Strict terms block outright; soft terms are weighted signals.
STRICT_TERMS = ("casino", "cialis", "hentai", "porn", "porno", "viagra", "xxx")
SOFT_TERMS = {
    "ads": 0.5,
    "adult": 0.7,
    "bet": 0.6,
    "bets": 0.7,
    "betting": 0.7,
    "bonus": 0.4,
    "cheap": 0.4,
    "dating": 0.5,
    "escort": 0.7,
    "free": 0.4,
    "jackpot": 0.7,
    "loans": 0.5,
    "nude": 0.7,
    "payday": 0.6,
    "pills": 0.7,
    "poker": 0.7,
    "replica": 0.6,
    "sex": 0.7,
    "slots": 0.6,
    "spam": 0.7,
    "track": 0.5,
    "webcam": 0.4,
    "win": 0.4,
}

_VERDICT_SCHEMA = (
    "rule string, verdict string, strict_hits int, soft_hits int, soft_weight double"
)


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Vocabulary:
    """Terms and thresholds for keyword-based blocking.

    A URL is blocked if it contains any strict term, or at least ``min_soft_hits`` distinct soft
    terms with a total weight of at least ``min_soft_weight``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_hits: int = 2
    min_soft_weight: float = 1.0


def extract_host(url_col: str) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return translate(
        _url_part(url_col, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url_col: str) -> Column:
    """Return the URL path: the text after the host, up to ``?`` or ``#``."""
    return _url_part(url_col, 2)


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, the matched ``rule``, ``verdict`` and distinct term counts.

    The longest matching rule applies, with ties broken by the longer host and then by block over allow.
    If no rule matches, the vocabulary is checked against the full URL, percent-decoded and lowercased.
    A term only matches when it has no adjacent letters, so ``sex`` does not match ``sussex``.

    A null URL has an empty host and path and is allowed. Rows are classified independently, and other
    columns pass through unless their names collide with the new columns.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    broadcast_rules = pages.sparkSession.sparkContext.broadcast(_rules_by_host(rules))
    vocabulary, schema = vocabulary or Vocabulary(), arrow_schema(_VERDICT_SCHEMA)
    max_labels = max((rule.host.count(".") + 1 for rule in rules), default=0)

    @arrow_udf(_VERDICT_SCHEMA)
    def classify(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        automaton = _build_automaton(vocabulary)
        strict_terms = set(vocabulary.strict)
        for columns in batches:
            rows = []
            for url, host, path in zip(*map(texts_of, columns)):
                terms = _find_terms(automaton, url)
                weights = [
                    vocabulary.soft[term] for term in sorted(terms - strict_terms)
                ]
                meets_threshold = (
                    len(weights) >= vocabulary.min_soft_hits
                    and sum(weights) >= vocabulary.min_soft_weight - 1e-9
                )
                term_decision = None, (
                    BLOCK if meets_threshold or terms & strict_terms else ALLOW
                )
                decision = (
                    _longest_matching_rule(
                        broadcast_rules.value, max_labels, host, path
                    )
                    or term_decision
                )
                rows.append(
                    (*decision, len(terms & strict_terms), len(weights), sum(weights))
                )
            yield pa.array(rows, pa.struct(schema))

    passthrough = struct(
        *passthrough_columns(pages, ["host", "path", *schema.names])
    ).alias("row")
    urls_df = pages.select(
        passthrough,
        "url",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    return urls_df.withColumn("judged", classify("url", "host", "path")).select(
        "row.*", "host", "path", "judged.*"
    )


def _url_part(url_col: str, group: int) -> Column:
    return regexp_extract(coalesce(url_col, lit("")), r"://([^/?#]*)([^?#]*)", group)


def _rules_by_host(rules: Sequence[Rule]) -> dict[str, list[tuple[str, str]]]:
    host_rules = defaultdict(list)
    for rule in rules:
        host_rules[rule.host.lower()].append((rule.path, rule.verdict))
    return dict(host_rules)


def _longest_matching_rule(
    host_rules: Mapping[str, list], max_labels: int, host: str, path: str
) -> tuple[str, str] | None:
    labels = host.rsplit(".", max_labels)
    matches = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain in (".".join(labels[start:]) for start in range(len(labels)))
        for prefix, verdict in host_rules.get(domain, ())
        if path.startswith(prefix)
    ]
    return max(matches)[2:] if matches else None


def _build_automaton(vocabulary: Vocabulary) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in [*vocabulary.soft, *vocabulary.strict]:
        automaton.add_word(term.lower(), (term, len(term.lower())))
    automaton.make_automaton()
    return automaton


def _find_terms(automaton: ahocorasick.Automaton, url: str) -> set[str]:
    text = f" {unquote(url).lower()} "
    matches = automaton.iter(text) if len(automaton) else ()
    return {
        term
        for end, (term, length) in matches
        if not (text[end - length].isalpha() or text[end + 1].isalpha())
    }
