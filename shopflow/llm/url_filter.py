"""Judging page URLs by host rules and by a weighted vocabulary.

A rule such as ``example.org/es/`` names a host and the beginning of a path; it
fits that host and its subdomains, and the longest rule that fits decides.
URLs without a rule are judged by their words: an Aho-Corasick automaton finds
the vocabulary's terms, and a term counts only where no letter touches it. A
URL is blocked when the weights of its distinct terms reach 1, so one strict
term (weight 1) is enough and soft terms need company.

A null URL, or one without ``://``, has an empty host and path and fits no
rule; its text, if any, is still searched for terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Terms that mark a page as unwanted alone, and those that do so only together.
STRICT_TERMS = ("adult", "casino", "escort", "gambling", "hentai", "malware", "nude", "phishing", "poker", "porn", "porno", "sex", "spam", "viagra", "warez", "xxx")
SOFT_TERMS = ("ads", "bet", "bets", "bonus", "cam", "cams", "cheap", "click", "crack", "dating", "farm", "free", "hack", "hot", "jackpot", "keygen", "loan", "loans", "lottery", "pharma", "pills", "prize", "slots", "teen", "torrent", "track", "win")
VOCABULARY: dict[str, float] = dict.fromkeys(STRICT_TERMS, 1.0) | dict.fromkeys(SOFT_TERMS, 0.5)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, or null."""

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return F.endswith(F.concat(F.lit("."), host), F.lit(f".{name}")) & F.startswith(path, F.lit(slash + rest))

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return reduce(lambda found, rule: F.coalesce(found, F.when(fits(rule), F.lit(rule))), longest_first, F.lit(None).cast("string"))


def term_weight(urls: pa.Array, found) -> list[float]:
    """Summed weights of the distinct terms of each URL that no letter touches."""
    weights = []
    for url in urls.to_pylist():
        text = (url or "").lower()
        hits = {}
        for last, (term, weight) in found.iter(text):
            before, after = last - len(term), last + 1
            if not (before >= 0 and text[before].isalpha()) and not (after < len(text) and text[after].isalpha()):
                hits[term] = weight
        weights.append(sum(hits.values()))
    return weights


def judge_urls(pages: DataFrame, rules: Mapping[str, str], vocabulary: Mapping[str, float] = VOCABULARY) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``term_weight`` of every page's URL.

    ``rules`` maps each rule to ``allow`` or ``block``. Repeated rows are judged each.
    """
    terms = {term.lower(): float(weight) for term, weight in vocabulary.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        found = ahocorasick.Automaton()
        for term, weight in terms.items():
            found.add_word(term, (term, weight))
        found.make_automaton()
        for batch in batches:
            weights = term_weight(batch.column("url"), found) if terms else [0.0] * batch.num_rows
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(weights, type=pa.float64())], names=["page_id", "url", "term_weight"])

    weighed = pages.select("page_id", "url").mapInArrow(search, "page_id long, url string, term_weight double")
    judged = weighed.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "term_weight")
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), list(rules)))
    own = F.when(F.col("term_weight") >= 1, BLOCK).otherwise(ALLOW)
    by_rule = reduce(lambda known, rule: known.when(F.col("rule") == rule[0], F.lit(rule[1])), rules.items(), F.when(F.lit(False), F.lit(None).cast("string")))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, own).alias("verdict"), "term_weight")
