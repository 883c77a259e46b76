"""Judging page addresses by host rules and a weighted vocabulary.

Rules name a host and the start of a path; the longest rule that fits decides.  Other
addresses are searched once for all vocabulary terms by an Aho-Corasick automaton.  A term
counts where no letter or digit touches it.  A strict term weighs enough to block alone,
soft terms only together.
"""

from __future__ import annotations

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import map_texts

#: (host, start of the path, verdict)
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

#: Terms that block an address alone: pornography, illegal goods and malware.
STRICT_TERMS = ("camgirl", "camgirls", "cracked-software", "escort-service", "free-porn", "hentai", "keygen", "milf",
                "onlyfans-leak", "porn", "porno", "pornhub", "sexcam", "sexchat", "warez", "xvideos", "xxx")
#: Terms that block only together with others: they also occur in harmless addresses.
SOFT_TERMS = ("18plus", "ads", "adult", "adults", "bet", "bets", "betting", "bonus", "casino", "cheap", "crack", "dating",
              "erotic", "escort", "explicit", "farm", "free", "gambling", "girls", "hot", "jackpot", "live", "loans", "naked",
              "nude", "nsfw", "pills", "poker", "sex", "sexy", "slots", "spam", "strip", "teen", "torrent", "track",
              "tracker", "viagra", "win", "x")


def vocabulary(strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS, together: int = 2) -> dict[str, float]:
    """Weights of all terms; an address is blocked from a sum of 1 over distinct terms."""
    return {t: 1 / together for t in soft} | {t: 1.0 for t in strict}


def term_weight(url: str, automaton: ahocorasick.Automaton) -> float:
    """Summed weight of the distinct terms that stand free in ``url``."""
    plain = url.lower()
    found = {}
    for last, (term, weight) in automaton.iter(plain):
        first = last - len(term) + 1
        if not (first and plain[first - 1].isalnum()) and not plain[last + 1:last + 2].isalnum():
            found[term] = weight
    return sum(found.values())


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, terms: dict[str, float] | None = None,
               key: str = "page_id", url: str = "url") -> DataFrame:
    """``(key, host, path, rule, verdict, term_weight)`` for every row, repeats included.

    The host stands after the first ``://``; an address without one, or a null, has an empty
    host and path.  ``rule`` is null where the vocabulary decided.
    """
    weights = terms or vocabulary()

    def start():
        automaton = ahocorasick.Automaton()
        for term, weight in weights.items():
            automaton.add_word(term, (term, weight))
        automaton.make_automaton()
        return lambda value: (value, term_weight(value, automaton))

    weighed = map_texts(pages, start, {"_url": "string", "term_weight": "double"}, key, url)
    at = F.instr("_url", "://")
    rest = F.when(at > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = (weighed.withColumn("_rest", rest)
             .withColumn("host", F.translate(F.regexp_extract("_rest", "^[^/?#]*", 0), upper, lower))
             .withColumn("path", F.regexp_extract("_rest", "^[^/?#]*([^?#]*)", 1)))
    rule = verdict = None
    for host, path, says in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule = F.when(fits, host + path) if rule is None else rule.when(fits, host + path)
        verdict = F.when(fits, says) if verdict is None else verdict.when(fits, says)
    by_terms = F.when(F.col("term_weight") >= 1 - 1e-9, "block").otherwise("allow")
    return parts.select(key, "host", "path", (rule if rules else F.lit(None).cast("string")).alias("rule"),
                        (verdict.otherwise(by_terms) if rules else by_terms).alias("verdict"), "term_weight")
