"""Tests for URL filtering. All URLs and pages are synthetic."""

import random
from collections import Counter
from urllib.parse import urljoin

from formbook.llm.queries import URL_RULES
from formbook.llm.url_filter import extract_alias_links, filter_urls, create_rule_table
from formbook.sources.storage import create_local_df
from tests.llm.test_jaccard_join import reference_connected_components


def make_pages_df(spark, rows):
    return create_local_df(spark, rows, "url string, html string")


def canonical_link_html(target):
    return f'<html><head><link rel="canonical" href="{target}"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        *URL_RULES,
        ("block", "Tie.test", ""),
        ("allow", "tie.test", ""),
        ("block", None, ""),
    ]
    expected = [
        (
            "http://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("ftp://net/", "net", "/", "net/", "block"),
        ("http://magnet/", "magnet", "/", None, "allow"),
        ("http://b.net?to=http://c.net/", "b.net", "", None, "allow"),
        ("http://b.net:80/", "b.net:80", "/", None, "allow"),
        (
            "http://É.example.com/de/a\nb",
            "É.example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("://x.org/fr/#/de/", "x.org", "/fr/", "org/fr/", "allow"),
        ("http://tie.test", "tie.test", "", "tie.test", "allow"),
        ("file:///net/", "", "/net/", None, "allow"),
        ("b.net/no-scheme", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    verdicts_df = filter_urls(
        make_pages_df(spark, [(row[0], None) for row in expected]),
        create_rule_table(spark, rules),
    )
    actual = verdicts_df.select("url", "host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    blocked_url = "http://bad.net/page"
    chain = [
        (f"http://hop.test/{n}", canonical_link_html(f"/{n + 1}")) for n in range(12)
    ]
    blocked_aliases = [
        *chain,
        (
            "http://hop.test/12",
            f"<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='{blocked_url}'\">",
        ),
        ("https://HOP.test/3#top", None),
        ("http://moved.test/", None),
        ("http://behind.test/", canonical_link_html("//example.net/en/")),
    ]
    allowed_pages = [
        ("http://example.net/en/", canonical_link_html("http://hop.test/0")),
        ("http://hop.test/3?other", None),
        ("http://a.test/", canonical_link_html("http://b.test/")),
        ("http://b.test/", canonical_link_html("http://a.test/")),
        (None, canonical_link_html(blocked_url)),
    ]
    redirects = make_pages_df(
        spark,
        [
            ("http://moved.test", blocked_url),
            ("http://a.test/", None),
            (None, blocked_url),
        ],
    )
    verdicts_df = filter_urls(
        make_pages_df(spark, blocked_aliases + allowed_pages),
        create_rule_table(spark, URL_RULES),
        redirects,
    )
    assert {row.url: (row.verdict, row.alias_of) for row in verdicts_df.collect()} == {
        **{url: ("block", blocked_url) for url, _ in blocked_aliases},
        **{url: ("allow", None) for url, _ in allowed_pages},
    }


def test_verdicts_match_reference_on_random_alias_graph(spark):
    rng = random.Random(0)
    site_verdicts = {
        "a.test/": None,
        "b.net/": "block",
        "example.net/en/": "allow",
        "c.org/fr/": "allow",
    }
    sampled_sites = rng.choices(list(site_verdicts), [20, 2, 2, 1], k=600)
    rule_verdicts = {
        f"http://{site}{n}": site_verdicts[site] for n, site in enumerate(sampled_sites)
    }
    urls = list(rule_verdicts)
    crawled = list(rule_verdicts)[:500]
    links = {url: rng.choice(urls) for url in rng.sample(crawled, 150)}
    redirects = [tuple(rng.choices(urls, k=2)) for _ in range(130)]

    components = reference_connected_components(urls, [*links.items(), *redirects])
    expected = {}
    for url in crawled:
        blocked_alias = min(
            (other for other in components[url] if rule_verdicts[other] == "block"),
            default=None,
        )
        expected[url] = (
            (rule_verdicts[url], None)
            if rule_verdicts[url]
            else ("block" if blocked_alias else "allow", blocked_alias)
        )
    assert sum(blocked_alias is not None for _, blocked_alias in expected.values()) > 50

    pages_df = make_pages_df(
        spark,
        [
            (url, canonical_link_html(links[url]) if url in links else "")
            for url in crawled
        ],
    )
    verdicts_df = filter_urls(
        pages_df, create_rule_table(spark, URL_RULES), make_pages_df(spark, redirects)
    )
    assert {
        row.url: (row.verdict, row.alias_of) for row in verdicts_df.collect()
    } == expected


def test_resolves_relative_references_against_page_url(spark):
    references = [
        "g",
        "./g/",
        "/g?x#y",
        "//h.test/g",
        "?y",
        "..",
        "../g",
        "../../../g",
        "g/./h/../i",
    ]
    bases = ["https://a.test/b/c/d?q", "http://a.test"]
    rows = [
        (base, canonical_link_html(reference))
        for base in bases
        for reference in references
    ]
    expected = [
        (base, urljoin(base, reference)) for base in bases for reference in references
    ]
    assert sorted(
        map(tuple, extract_alias_links(make_pages_df(spark, rows)).collect())
    ) == sorted(expected)


def test_extracts_only_valid_canonical_and_meta_refresh_links(spark):
    html = f"""
        <link href='/a?x=1&amp;y=2' rel='alternate Canonical'/> <link rel=canonical href=/b>
        <meta content="5;url=/c" http-equiv="refresh"> <meta http-equiv="refresh" content="30">
        <link rel="stylesheet" href="/canonical.css"> <a rel="canonical" href="/anchor">
        <!-- {canonical_link_html("/comment")} --> <script>'{canonical_link_html("/script")}'</script>
        {canonical_link_html("#top")} {canonical_link_html("")} <!-- {"<p>never closed " * 100_000}"""
    links = extract_alias_links(
        make_pages_df(spark, [("http://a.test/", html)])
    ).collect()
    assert sorted(link.target for link in links) == [
        f"http://a.test/{path}" for path in ("a?x=1&y=2", "b", "c")
    ]
