"""Allow or block web addresses: host rules first, then a weighted vocabulary.

A rule names a host and the beginning of a path and holds for the host and all
of its subdomains; the longest fitting rule decides. Where none fits, an
Aho-Corasick automaton finds the terms of a vocabulary in the address. A term
counts only where no letter touches it on either side. One strict term blocks
an address, and so do two different soft ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "camgirls", "escorts", "warez", "keygen", "phishing")
SOFT_TERMS = (
    "adult", "bet", "betting", "bingo", "casino", "crack", "dating", "free", "gambling", "jackpot", "loan",
    "lottery", "nude", "payday", "pills", "poker", "sex", "sexy", "slots", "torrent", "viagra", "win",
)
SOFT_HITS = 2


@dataclass(frozen=True)
class Rule:
    """``verdict`` (``allow`` or ``block``) for ``host``, its subdomains, and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def _by_host(rules: Sequence[Rule]) -> dict[str, list[Rule]]:
    hosts: dict[str, list[Rule]] = {}
    for rule in rules:
        hosts.setdefault(rule.host, []).append(rule)
    return hosts


def longest_rule(hosts: dict[str, list[Rule]], host: str, path: str) -> Rule | None:
    """The longest rule for ``host`` or a parent domain whose path begins ``path``."""
    best, suffix = None, host
    while suffix:
        for rule in hosts.get(suffix, ()):
            if path.startswith(rule.path) and (best is None or len(rule.name) > len(best.name)):
                best = rule
        suffix = suffix.partition(".")[2]
    return best


def _automaton(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    if len(found):
        found.make_automaton()
    return found


def term_hits(automaton: ahocorasick.Automaton, url: str) -> tuple[int, int]:
    """How many different strict and soft terms stand in ``url`` with no letter beside them."""
    strict, soft = set(), set()
    if len(automaton):
        for end, (term, is_strict) in automaton.iter(url):
            start = end - len(term)
            if not (start >= 0 and url[start].isalpha()) and not (end + 1 < len(url) and url[end + 1].isalpha()):
                (strict if is_strict else soft).add(term)
    return len(strict), len(soft)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_hits: int = SOFT_HITS,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """A verdict for every row: id, host, path, rule, verdict, and the numbers of strict and soft terms.

    A null address, or one without ``://``, has an empty host and path, fits no
    rule, and is judged by its terms (null: allowed). Repeated rows are judged
    alike; an empty table gives an empty result; other columns are ignored.
    """
    hosts = _by_host(rules)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(strict, soft)
        for batch in batches:
            names, verdicts, hits = [], [], []
            for host, path, url in zip(batch["host"], batch["path"], batch["lowered"], strict=True):
                rule = longest_rule(hosts, host, path)
                found = term_hits(automaton, url)
                blocked = found[0] >= 1 or found[1] >= soft_hits
                names.append(rule.name if rule else None)
                verdicts.append(rule.verdict if rule else "block" if blocked else "allow")
                hits.append(found)
            yield pd.DataFrame(
                {
                    id_col: batch[id_col],
                    "host": batch["host"],
                    "path": batch["path"],
                    "rule": pd.Series(names, dtype=object),
                    "verdict": pd.Series(verdicts, dtype=object),
                    "strict_terms": pd.Series([x for x, _ in hits], dtype="int32"),
                    "soft_terms": pd.Series([x for _, x in hits], dtype="int32"),
                }
            )

    url = F.coalesce(F.col(url_col), F.lit(""))
    after = F.when(F.instr(url, "://") > 0, F.substring_index(F.regexp_replace(url, r"(?s)^.*?://", "\u0001"), "\u0001", -1))
    after = F.coalesce(after, F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = pages.select(
        F.col(id_col),
        F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), upper, lower).alias("host"),
        F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1).alias("path"),
        F.lower(url).alias("lowered"),
    )
    kind = parts.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, host string, path string, rule string, verdict string, strict_terms int, soft_terms int"
    return parts.mapInPandas(judge, schema)
