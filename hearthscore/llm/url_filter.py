"""URL filtering with allow/block rules and weighted keyword matching."""

import math
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that are enough on their own to flag adult, gambling, pharmacy or piracy sites.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "milf",
    "porn",
    "porno",
    "sexcam",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)
# Terms that are common on such sites and in link spam, but harmless on their own.
SOFT_TERMS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "bonus",
    "cheap",
    "crack",
    "dating",
    "erotic",
    "escort",
    "free",
    "gambling",
    "jackpot",
    "loans",
    "lottery",
    "naked",
    "nude",
    "payday",
    "pharmacy",
    "pills",
    "poker",
    "prize",
    "replica",
    "sex",
    "sexy",
    "slots",
    "spam",
    "torrent",
    "track",
    "webcam",
    "win",
)
# A URL is blocked when its distinct terms reach a total weight of 1: one strict or two soft terms.
TERM_WEIGHTS = dict.fromkeys(STRICT_TERMS, 1.0) | dict.fromkeys(SOFT_TERMS, 0.5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MATCHES_ARROW_TYPE = pa.struct(
    [("terms", pa.list_(pa.string())), ("weight", pa.float64())]
)


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    term_weights: Mapping[str, float] = TERM_WEIGHTS,
) -> DataFrame:
    """Add a ``verdict`` for each ``url`` from the longest matching rule, or else from its terms.

    Terms are matched against the full percent-decoded, lowercased URL and must not be adjacent to a
    letter. If no rule matches, a URL is blocked when its distinct terms' weights sum to 1 or more.
    Block rules take precedence among rules of equal length. Rules compile to a single expression,
    which scales to a few hundred rules.

    Returns all input rows and columns plus ``host``, ``path``, ``rule``, ``terms``, ``term_weight``
    and ``verdict``, overwriting columns of the same name. A URL that is null or lacks ``://`` gets
    an empty host and path; null and empty URLs are allowed. Rows are classified independently.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict must be allow or block")
    url = F.coalesce(F.make_valid_utf8("url"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)

    @F.arrow_udf("struct<terms: array<string>, weight: double>")
    def score_terms_udf(urls: pa.Array) -> pa.Array:
        return _score_terms(urls, term_weights)

    matched_rule = _match_longest_rule(rules)
    term_verdict = F.when(F.col("terms.weight") >= 1, "block").otherwise("allow")
    url_columns = {"host": host, "path": path, "terms": score_terms_udf(url)}
    return pages.withColumns(url_columns).withColumns(
        {
            "rule": matched_rule["name"],
            "terms": F.col("terms.terms"),
            "term_weight": F.col("terms.weight"),
            "verdict": F.coalesce(matched_rule["verdict"], term_verdict),
        }
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{host.lower()}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda r: (len(r.host + r.path), r)
        )[::-1]
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _score_terms(urls: pa.Array, term_weights: Mapping[str, float]) -> pa.Array:
    weights = {term.lower(): weight for term, weight in term_weights.items() if term}
    automaton = ahocorasick.Automaton()
    for term in weights:
        automaton.add_word(term, term)
    automaton.make_automaton()

    def score_url(url: str) -> tuple[list[str], float]:
        url = f" {unquote(url).lower()} "
        terms = {
            term
            for end_index, term in (automaton.iter(url) if weights else ())
            if not url[end_index - len(term)].isalpha()
            and not url[end_index + 1].isalpha()
        }
        return sorted(terms), math.fsum(weights[term] for term in terms)

    return pa.array(
        map(score_url, urls.to_pylist()), _MATCHES_ARROW_TYPE, size=len(urls)
    )
