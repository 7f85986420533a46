"""Judge web addresses by host rules and by weighted vocabulary.

A strict term rejects an address by itself; soft terms reject it only when
several different ones occur.  All terms are found in one pass with an
Aho-Corasick automaton, and a hit counts only as a whole word: the characters
next to it must not be letters or digits.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that mark an address as unwanted wherever they stand as a word.
STRICT_TERMS = ("casino", "escort", "gambling", "hentai", "malware", "nsfw", "phishing", "porn", "sex", "spam",
                "viagra", "warez", "xxx")

#: Terms that are common on unwanted sites and harmless alone.
SOFT_TERMS = ("adult", "bet", "bonus", "cheap", "crack", "credit", "dating", "deal", "discount", "download", "farm",
              "free", "hot", "keygen", "loan", "lottery", "pharmacy", "pills", "poker", "prize", "replica", "slots",
              "torrent", "win")

#: (verdict, host, path) rules; the longest that fits an address decides.
HOST_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
              ("allow", "org", "/fr/"))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]]) -> Column:
    """The longest rule whose host is the address's or a parent of it and whose path begins the address's."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def term_counter(strict: Sequence[str], soft: Sequence[str]):
    """A function from addresses to their numbers of strict hits and of different soft terms."""
    def count(urls: pd.Series) -> pd.DataFrame:
        automaton = ahocorasick.Automaton()
        for term in {*soft, *strict}:
            automaton.add_word(term.lower(), (term.lower(), term in strict))
        automaton.make_automaton()
        rows = []
        for url in urls:
            text = (url or "").lower()
            hits, different = 0, set()
            for end, (term, is_strict) in automaton.iter(text):
                start = end - len(term)
                if (start >= 0 and text[start].isalnum()) or text[end + 1:end + 2].isalnum():
                    continue
                if is_strict:
                    hits += 1
                else:
                    different.add(term)
            rows.append((hits, len(different)))
        return pd.DataFrame(rows, columns=["strict_hits", "soft_terms"])

    return count


def judge_urls(pages: DataFrame, *, url: str = "url", rules: Iterable[tuple[str, str, str]] = HOST_RULES,
               strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
               soft_limit: int = 2) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``strict_hits``, ``soft_terms`` and ``verdict`` to the rows.

    A host rule decides first.  Without one, the verdict is ``block`` from one
    strict hit or ``soft_limit`` different soft terms on, else ``allow``.  A
    null, empty or relative address has an empty host and path and no rule.
    Every row gives one row; columns of these names are replaced.
    """
    if not {*strict, *soft}:
        raise ValueError("the vocabulary is empty")
    count = F.pandas_udf(term_counter(tuple(strict), tuple(soft)), "strict_hits int, soft_terms int")
    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    judged = judged.withColumns({"_rule": matching_rule(F.col("host"), F.col("path"), rules),
                                 "_terms": count(F.col(url))})
    by_terms = F.when((F.col("_terms.strict_hits") > 0) | (F.col("_terms.soft_terms") >= soft_limit), "block"
                      ).otherwise("allow")
    return judged.withColumns({
        "rule": F.col("_rule.rule"), "strict_hits": F.col("_terms.strict_hits"),
        "soft_terms": F.col("_terms.soft_terms"), "verdict": F.coalesce(F.col("_rule.verdict"), by_terms),
    }).drop("_rule", "_terms")
