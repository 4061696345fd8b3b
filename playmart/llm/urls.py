"""URL filtering by allow and block rules, falling back to host reputation if no rule matches.

A host's bad-page rate has a beta prior centred on its registered domain's rate. In turn, a domain's
prior is centred on its public suffix's rate, and a suffix's prior on the global rate. Each level's
prior strength is estimated from the variance between siblings (empirical Bayes, by the method of
moments). A host with many labelled pages stays near its observed rate, while one with few or none
shrinks towards its domain's. A host is blocked only if the lower credible bound of its rate exceeds
the limit. Page counts are aggregated before the shuffle, so very large hosts add no extra cost.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
)

from playmart.llm.columns import ascii_lower, null_to_empty
from playmart.operators.joins import lookup_join
from playmart.runtime.scratch import materialize

# Common two-label public suffixes. For any other host, the last label is used as the suffix.
PUBLIC_SUFFIXES = frozenset(
    "ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx "
    "com.tr github.io gov.uk net.au org.au org.uk".split()
)

# A page is labelled bad if its visible text violates any of these limits.
MIN_WORDS = 10
MAX_SYMBOL_WORD_SHARE = 0.25
MAX_REPEATED_WORD_SHARE = 0.25

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1|\z)[^<>]*>?|<!--.*?(?:-->|\z)|<[^<>]*>"
_SYMBOL_AT_WORD_END = r"(?:[#$%&*|~^=+]|[!?]{2})(?=\s|\z)"
_REPEATED_WORD = r"\s(\S++)(?=\s++\1\s)"
_HOST_LEVELS = ("suffix", "domain", "site")
# Prior strength as a pseudo-count of pages. The default applies when it cannot be estimated.
_MIN_STRENGTH = 2.0
_MAX_STRENGTH = 1000.0
_DEFAULT_STRENGTH = 10.0


class Rule(NamedTuple):
    """An allow or block rule for a host and path ``pattern``, such as ``example.com/news/``.

    Matches URLs on that host or any of its subdomains whose path starts with the pattern's path.
    """

    verdict: Literal["allow", "block"]
    pattern: str


@dataclass(frozen=True)
class UrlPolicy:
    """URL rules and thresholds for reputation-based blocking.

    A host is blocked if its bad-page rate exceeds ``max_bad_share`` at the given ``confidence``.
    """

    rules: Sequence[Rule] = ()
    max_bad_share: float = 0.5
    confidence: float = 0.95
    public_suffixes: Collection[str] = PUBLIC_SUFFIXES


def classify_urls(pages: DataFrame, labels: DataFrame, policy: UrlPolicy) -> DataFrame:
    """Assign an allow or block ``verdict`` to each row (``page_id``, ``url``) of ``pages``.

    ``labels`` has a ``url`` and a ``bad`` flag, where null means unknown. The result also has the
    URL's ``host`` and ``path``, the pattern of the longest matching ``rule``, and the host's
    posterior ``bad_share`` with its lower bound ``bad_share_low``.

    URLs that are null or have no ``://`` get an empty host and path, and all share one reputation.
    Block rules win ties between patterns of equal length. Without any labels, no host is blocked
    by reputation. Duplicate rows each get a verdict, extra columns are ignored, and empty input
    gives an empty result.
    """
    urls = pages.select("page_id", *_extract_host_and_path()).withColumn(
        "site", _normalize_host()
    )
    reputations = _estimate_site_reputations(
        urls.select("site"), labels, policy.public_suffixes
    )
    margin = NormalDist().inv_cdf(policy.confidence) * col("deviation")
    exceeds_threshold = col("bad_share_low") > policy.max_bad_share
    reputation_verdict = when(exceeds_threshold, "block").otherwise("allow")
    return (
        lookup_join(urls, reputations, ["site"])
        .withColumn("rule", _match_longest_rule(policy.rules))
        .withColumn("bad_share_low", greatest(col("bad_share") - margin, lit(0.0)))
        .select(
            *("page_id", "host", "path"),
            col("rule.pattern").alias("rule"),
            coalesce("rule.verdict", reputation_verdict).alias("verdict"),
            *("bad_share", "bad_share_low"),
        )
    )


def label_pages_by_content(pages: DataFrame) -> DataFrame:
    """Derive a heuristic ``bad`` label for each ``url`` from its ``html``, for unlabelled crawls.

    A page is bad if it has too few visible words, or if too many of them end in symbols or repeat
    the previous word. Null html gives a null label.
    """
    visible_text = pages.select(
        "url", regexp_replace("html", _MARKUP, " ").alias("shown")
    )
    patterns = {
        "words": r"\S+",
        "symbols": _SYMBOL_AT_WORD_END,
        "echoes": _REPEATED_WORD,
    }
    match_counts = visible_text.withColumns(
        {
            name: regexp_count("shown", lit(pattern))
            for name, pattern in patterns.items()
        }
    )
    word_count = col("words")
    is_bad = (
        (word_count < MIN_WORDS)
        | (col("symbols") > MAX_SYMBOL_WORD_SHARE * word_count)
        | (col("echoes") > MAX_REPEATED_WORD_SHARE * word_count)
    )
    return match_counts.select("url", is_bad.alias("bad"))


def _extract_host_and_path() -> list[Column]:
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def _normalize_host() -> Column:
    """Strip user info, port and trailing dot from ``host`` so its variants share one reputation."""
    return regexp_replace("host", r"^.*@|\.?(:\d*)?\z", "")


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule.pattern), rule.verdict), reverse=True
    ):
        host, slash, path = rule.pattern.partition("/")
        host_matches = concat(lit("."), "host").endswith(f".{host.lower()}")
        fields = (lit(value).alias(name) for name, value in rule._asdict().items())
        is_match = host_matches & col("path").startswith(slash + path)
        match_exprs.append(when(is_match, struct(*fields)))
    return coalesce(
        *match_exprs, lit(None).cast("struct<verdict: string, pattern: string>")
    )


def _estimate_site_reputations(
    sites: DataFrame, labels: DataFrame, suffixes: Collection[str]
) -> DataFrame:
    """Estimate the posterior ``bad_share`` and ``deviation`` of every ``site``, labelled or not."""
    site_labels = labels.select("bad", *_extract_host_and_path()).select(
        _normalize_host().alias("site"), "bad"
    )
    counts = (
        site_labels.unionByName(sites, allowMissingColumns=True)
        .groupBy("site")
        .agg(count("bad").alias("rated"), count_if("bad").alias("bad"))
    )
    site_stats = materialize(_with_parent_domains(counts, suffixes))
    num_labelled, num_bad = (
        value or 0 for value in _sum_rating_counts(site_stats).first()
    )

    parent = "web"
    # A pseudo-count of 0.5 per class keeps the rate away from 0 and 1.
    global_rate = (num_bad + 0.5) / (num_labelled + 1)
    posteriors = _sum_rating_counts(site_stats, parent).withColumn(
        "bad_share", lit(global_rate)
    )
    for level in _HOST_LEVELS:
        priors = posteriors.select(
            parent,
            col("bad_share").alias("prior"),
            col("rated").alias("parent_rated"),
            try_divide("bad", "rated").alias("parent_share"),
        )
        posteriors = _with_beta_posterior(
            materialize(
                lookup_join(
                    _sum_rating_counts(site_stats, parent, level), priors, [parent]
                )
            )
        )
        parent = level
    return posteriors.select("site", "bad_share", "deviation")


def _with_parent_domains(sites: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add each site's public ``suffix``, registered ``domain`` and the constant root key ``web``."""
    depths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)

    def extract_suffix(extra_labels: int) -> Column:
        suffix_matches = (
            when(
                substring_index("site", ".", -depth).isin(*suffixes),
                substring_index("site", ".", -depth - extra_labels),
            )
            for depth in depths
        )
        return coalesce(
            *suffix_matches, substring_index("site", ".", -1 - extra_labels)
        )

    # IP addresses with the same trailing octets are unrelated, so do not group them by those.
    is_ip_address = col("site").rlike(r"^(\[|[\d.]+\z)")
    return sites.withColumns(
        {
            "web": lit(""),
            "suffix": when(is_ip_address, "").otherwise(extract_suffix(0)),
            "domain": when(is_ip_address, col("site")).otherwise(extract_suffix(1)),
        }
    )


def _sum_rating_counts(site_stats: DataFrame, *keys: str) -> DataFrame:
    return site_stats.groupBy(*keys).agg(
        F.sum("rated").alias("rated"), F.sum("bad").alias("bad")
    )


def _with_beta_posterior(groups: DataFrame) -> DataFrame:
    """Add the mean ``bad_share`` and the standard ``deviation`` of each group's beta posterior."""
    prior_strength = _estimate_prior_strength(groups)
    effective_count = col("rated") + prior_strength
    mean = (col("bad") + prior_strength * col("prior")) / effective_count
    stddev = sqrt(mean * (1 - mean) / (effective_count + 1))
    return groups.withColumns({"bad_share": mean, "deviation": stddev})


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the beta prior's strength, in pages, from the variance between sibling groups.

    The expected variance is the sampling variance plus ``1 / (strength + 1)`` of the excess that
    would result if every group were entirely good or entirely bad (Kleinman, 1973).
    """
    num_labelled = col("rated")
    mean = col("parent_share")
    sampling_dispersion = mean * (1 - mean) * (1 - num_labelled / col("parent_rated"))
    observed_dispersion = num_labelled * (col("bad") / num_labelled - mean) ** 2
    sums = groups.filter(num_labelled > 0).agg(
        F.sum(observed_dispersion - sampling_dispersion),
        F.sum(sampling_dispersion * (num_labelled - 1)),
    )
    excess, max_excess = sums.first()
    if not max_excess:
        return _DEFAULT_STRENGTH
    if excess <= 0:
        return _MAX_STRENGTH
    return min(max(max_excess / excess - 1, _MIN_STRENGTH), _MAX_STRENGTH)
