"""Tests that URL rules take precedence and host reputations reflect observed page labels."""

from __future__ import annotations

import numpy as np
import pytest

from playmart.llm.queries import URL_POLICY, url_verdicts
from playmart.llm.urls import Rule, UrlPolicy, label_pages_by_content, classify_urls
from playmart.plain_sql import load_sql
from tests.llm.corpora import (
    write_corpus_folder,
    make_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_matches_sql

# All URLs here, including the credentials in one of them, are synthetic test data.
EDGE_CASE_URLS = (
    None,
    "",
    "example.net/en/",
    "http://example.net",
    "http://net/",
    "HTTP://WWW.EXAMPLE.NET/en/a?b#c",
    "http://example.net/EN/",
    "http://badexample.net/en/",
    "http://example.com?next=http://example.net/",
    "http://user:secret@example.com:80/de/",
    "http://ÉCOLE.org/fr/#/de/",
    "://a.org/fr/\nmore",
    f"http://[::1]/{'long/' * 20_000}",
)


def make_outcomes_df(spark, host_counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/{page}", page < num_bad)
        for host, (num_bad, num_pages) in host_counts.items()
        for page in range(num_pages)
    ]
    return spark.createDataFrame(rows, "url string, bad boolean")


def test_rules_match_reference_sql_and_determine_verdicts(spark, data_dir, tmp_path):
    verdicts_by_rule = {rule.pattern: {rule.verdict} for rule in URL_POLICY.rules}
    for folder in (
        data_dir,
        write_corpus_folder(tmp_path, pages=enumerate(EDGE_CASE_URLS)),
    ):
        classified_df = url_verdicts(spark, folder)
        rule_matches_df = classified_df.select("page_id", "host", "path", "rule")
        assert_matches_sql(rule_matches_df, load_sql("url_rule_matches"), folder)
        assert all(
            row.verdict in verdicts_by_rule.get(row.rule, {"allow"})
            for row in classified_df.collect()
        )


def test_hosts_with_few_observations_inherit_domain_reputation(shuffling_spark):
    host_counts = {f"h{n}.fine{n // 4}.co.uk": (n % 3, 30) for n in range(40)}
    host_counts |= {f"h{n}.spam.co.uk": (28 + n % 3, 30) for n in range(40)}
    host_counts |= {
        "unlucky.fine1.co.uk": (1, 1),
        "honest.spam.co.uk": (0, 150),
        "10.0.0.1": (50, 50),
    }
    expected = {
        "new.spam.co.uk/": "block",
        "H1.spam.co.uk.:8080/": "block",
        "h1.spam.co.uk/about": "allow",
        "honest.spam.co.uk/": "allow",
        "unlucky.fine1.co.uk/": "allow",
        "unknown.co.uk/": "allow",
        "10.0.0.1/": "block",
        "192.168.0.1/": "allow",
        "a.example/b": "block",
    }
    host_counts |= {"10.9.9.9": (0, 50)}
    tied_rules = [Rule("allow", "a.example"), Rule("block", "example/b")]
    policy = UrlPolicy([Rule("allow", "spam.co.uk/about"), *tied_rules])
    pages_df = make_df(
        shuffling_spark, "pages", enumerate(f"http://{url}" for url in expected)
    )
    rows = sorted(
        classify_urls(
            pages_df, make_outcomes_df(shuffling_spark, host_counts), policy
        ).collect()
    )
    assert dict(zip(expected, (row.verdict for row in rows))) == expected


def test_posteriors_approximate_those_under_the_true_prior(spark):
    rng = np.random.default_rng(0)
    bad_counts = rng.binomial(20, rng.beta(2, 6, 600)).tolist()
    host_counts = {
        f"h{n}.example.com": (count, 20) for n, count in enumerate(bad_counts)
    }
    pages_df = make_df(
        spark, "pages", enumerate(f"http://{host}/" for host in host_counts)
    )
    for row in classify_urls(
        pages_df, make_outcomes_df(spark, host_counts), UrlPolicy()
    ).collect():
        assert row.bad_share == pytest.approx(
            (bad_counts[row.page_id] + 2) / 28, abs=0.025
        )
        assert row.bad_share_low < row.bad_share


def test_labels_pages_by_content(spark):
    expected_by_body = {
        generate_text(1, 60_000): False,
        f"<script>{'x|| ' * 500}</script><!-- {'ad ' * 500} -->{generate_text(1, 50)}": False,
        generate_text(1, 50).replace(" ", "$$$ "): True,
        "buy " * 50: True,
        "": True,
    }
    pages = [(n, None, f"<p>{body}</p>") for n, body in enumerate(expected_by_body)] + [
        (9, None, None)
    ]
    labels = label_pages_by_content(make_df(spark, "pages", pages)).collect()
    assert [row.bad for row in labels] == [*expected_by_body.values(), None]


def test_duplicate_rows_without_labels_are_allowed(spark):
    rows = [(1, "http://a.example/"), (1, "http://a.example/"), (None, None)]
    pages_df = with_clashing_columns(make_df(spark, "pages", rows))
    classified_df = classify_urls(
        pages_df, label_pages_by_content(pages_df), UrlPolicy()
    )
    assert [row.verdict for row in classified_df.collect()] == ["allow"] * 3


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert url_verdicts(spark, write_corpus_folder(tmp_path)).isEmpty()
