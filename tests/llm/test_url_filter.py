import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from gridcrest.llm import queries
from gridcrest.llm.url_filter import (
    PathTemplateTree,
    UrlRule,
    filter_urls,
    label_by_content,
)
from tests.llm.corpora import (
    collect_by_id,
    create_corpus_df,
    read_rows,
    generate_text,
    write_data_dir,
)

PAGES_SCHEMA = "page_id long, url string"
LABELLED_URLS_SCHEMA = "url string, bad boolean"

# Synthetic URLs, some deliberately malformed.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/1",
    "://",
    "http://NET",
    "http://net/",
    "HTTP://A.Example.NET/en/X?q=/de/#f",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.com?x=/de/",
    "http://example.com:80/de/",
    "http://ÉXAMPLE.org/fr/a\nb",
    "a?b://example.com/de/http://example.org/fr/",
    "http://internet/x",
    "http://deep.test" + "/x" * 5000,
]


def reference_rule_match(url):
    _, separator, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest if separator else "").groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    host_rules = [
        rule for rule in queries.SITE_RULES if f".{host}".endswith(f".{rule.host}")
    ]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    return (
        host,
        path,
        max((rule.host + rule.path for rule in matching_rules), key=len, default=None),
    )


def test_hosts_paths_and_rules_match_brute_force(spark, medium_dir, tmp_path):
    rows = read_rows(medium_dir, "pages", "page_id", "url", "html")
    rows += [
        (-i, url, None if i % 2 else "<p>") for i, url in enumerate(EDGE_CASE_URLS)
    ]
    rows += [rows[0], (None, "http://example.org/", "")]
    data_dir = write_data_dir(
        tmp_path,
        pages=(rows, {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}),
    )
    result = queries.url_verdicts(spark, data_dir).collect()
    assert Counter(tuple(row[:4]) for row in result) == Counter(
        (page_id, *reference_rule_match(url)) for page_id, url, _ in rows
    )
    verdicts = {rule.name: rule.verdict for rule in queries.SITE_RULES}
    for row in result:
        assert row.verdict == verdicts.get(
            row.rule, "block" if (row.purity or 0) > 0.6 else "allow"
        )


@pytest.mark.parametrize("broadcast_bytes", [2**24, 0])
def test_templates_generalise_to_unseen_urls(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("gridcrest.llm.execution.MAX_BROADCAST_BYTES", broadcast_bytes)
    labelled_urls = [
        ("http://once.test/a", True),
        ("http://once.test/b", None),
        (None, True),
    ]
    labelled_urls += [("http://copy.test/", True)] * 50
    for i in range(30):
        labelled_urls.append((f"http://spam.test/{generate_text(i, 1)}", True))
        for language in ("en", "de", "fr"):
            labelled_urls.append((f"http://news.test/{language}/tag/{i}", i > 1))
            labelled_urls.append(
                (f"http://news.test/{language}/story/{generate_text(i, 1)}", i < 2)
            )
            labelled_urls.append((f"http://blog.test/{language}/tag/{i}", False))
    expected = {
        "http://news.test/en/tag/777": ("/*/tag/{n}", "block"),
        "http://news.test/es/tag/8/feed": ("/*/tag/{n}", "block"),
        "http://news.test/de/tag/9": ("/*/tag/{n}", "allow"),
        "http://news.test/fr/story/unseen": ("/*/story/*", "allow"),
        "http://news.test/fr/other/tag": ("/*", "allow"),
        "http://blog.test/en/tag/777": ("/*/tag/{n}", "allow"),
        "http://spam.test/anything": ("/*", "block"),
        "http://once.test/a": ("/*", "allow"),
        "http://copy.test/": ("", "allow"),
        "http://unknown.test/en/tag/1": (None, "allow"),
    }
    tree = PathTemplateTree.fit(
        create_corpus_df(spark, labelled_urls, LABELLED_URLS_SCHEMA)
    )
    pages_df = create_corpus_df(spark, enumerate(expected), PAGES_SCHEMA)
    result = collect_by_id(
        filter_urls(pages_df, tree, [UrlRule("allow", "test", "/de/")]), "page_id"
    )
    assert {
        url: (result[i].template, result[i].verdict) for i, url in enumerate(expected)
    } == expected


def test_urls_with_long_common_prefix_get_separate_verdicts(spark):
    # Synthetic URLs.
    host = "http://deep.test"
    prefix = "/a/b/c/d/e/f/g/h"
    labelled_urls = [
        (f"{host}{prefix}/{section}/{i}", section == "ads")
        for section in ("ads", "story")
        for i in range(20)
    ]
    tree = PathTemplateTree.fit(
        create_corpus_df(spark, labelled_urls, LABELLED_URLS_SCHEMA)
    )
    pages_df = create_corpus_df(
        spark,
        [
            (1, f"{host}{prefix}/ads/99"),
            (2, f"{host}{prefix}/story/99"),
            (3, f"{host}/a"),
        ],
        PAGES_SCHEMA,
    )
    assert {
        row.page_id: (row.template, row.verdict)
        for row in filter_urls(pages_df, tree).collect()
    } == {
        1: (prefix + "/ads/{n}", "block"),
        2: (prefix + "/story/{n}", "allow"),
        3: ("/a", "allow"),
    }


def reference_url_tree(
    urls: list[tuple[list[str], int]], prior: float
) -> tuple[float, dict]:
    """Build a (purity, children) node from (remaining segments, label) pairs, recursing one level at a time."""
    n, n_bad = len(urls), sum(bad for _, bad in urls)
    branches = defaultdict(list)
    children = defaultdict(list)
    for segments, bad in urls:
        if segments:
            branches[segments[0]].append((segments[1:], bad))
    for segment, child_urls in branches.items():
        excess = sum(bad for _, bad in child_urls) - len(child_urls) * n_bad / n
        variance = (
            n_bad / n * (1 - n_bad / n) * len(child_urls) * (n - len(child_urls)) / n
        )
        children[
            (
                segment
                if len(child_urls) >= 5
                and (len(child_urls) == n or excess**2 > 9 * variance)
                else "*"
            )
        ] += child_urls
    return (n_bad + 5 * prior) / (n + 5), {
        child: reference_url_tree(
            child_urls,
            (n_bad - sum(bad for _, bad in child_urls) + 5 * prior)
            / (n - len(child_urls) + 5),
        )
        for child, child_urls in children.items()
    }


def test_templates_purities_and_verdicts_match_reference_tree(spark):
    rng = random.Random(4)
    paths = {
        (rng.choice("ab"), *rng.choices("wxyz", k=rng.randrange(8)))
        for _ in range(4000)
    }
    paths |= {
        ("c", *"stem"[: rng.randrange(2, 5)], *rng.choices("xy", k=rng.randrange(6)))
        for _ in range(300)
    }
    labels = {
        path: rng.random() < 0.1 + 0.4 * (path[2:3] + path[4:6]).count("x")
        for path in sorted(paths)
    }
    prior = sum(labels.values()) / len(labels)
    host_trees = {
        host: reference_url_tree(
            [(p[1:], bad) for p, bad in labels.items() if p[0] == host], prior
        )
        for host in "abc"
    }
    test_paths = [
        *labels,
        *(
            (rng.choice("abc"), *rng.choices("stxyq", k=rng.randrange(9)))
            for _ in range(500)
        ),
    ]

    tree = PathTemplateTree.fit(
        create_corpus_df(
            spark,
            [("://" + "/".join(p), bad) for p, bad in labels.items()],
            LABELLED_URLS_SCHEMA,
        )
    )
    pages_df = create_corpus_df(
        spark, enumerate("://" + "/".join(path) for path in test_paths), PAGES_SCHEMA
    )
    result = collect_by_id(filter_urls(pages_df, tree), "page_id")
    assert len(tree.levels) > 2 and len(result) == len(test_paths)
    for page_id, (host, *segments) in enumerate(test_paths):
        (purity, children), template = host_trees[host], ""
        while (
            segments
            and (child := segments[0] if segments[0] in children else "*") in children
        ):
            (purity, children), template, segments = (
                children[child],
                f"{template}/{child}",
                segments[1:],
            )
        row = result[page_id]
        assert (row.template, row.purity) == (template, pytest.approx(purity))
        assert row.verdict == ("block" if purity > 0.6 else "allow")


def test_job_count_does_not_scale_with_path_depth(spark):
    job_counts = {}
    for depth in (10, 5000):
        urls = [f"http://trap.test{'/a' * (depth - i)}" for i in range(5)]
        spark.sparkContext.setJobGroup(f"depth {depth}", "")
        tree = PathTemplateTree.fit(
            create_corpus_df(spark, [(url, True) for url in urls], LABELLED_URLS_SCHEMA)
        )
        [row] = filter_urls(
            create_corpus_df(spark, [(1, urls[-1])], PAGES_SCHEMA), tree
        ).collect()
        job_counts[depth] = len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth {depth}")
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert (row.template, row.verdict) == (row.path, "block")
    assert job_counts[5000] <= job_counts[10] + 3


def test_content_labels_use_only_visible_text(spark):
    text = generate_text(1, 80)
    pages = [
        (
            "good",
            f"<script>{'$!' * 99}'</p>'</script><!-- {'#' * 99} --><p id=casino>{text}&amp;&amp;</p>",
        ),
        ("noisy", f"<p>{text.replace(' ', '!! ')}</p>"),
        ("thin", f"<p>Hello</p><style>{text}"),
        ("spam", f"<p>{text} Casino.</p>"),
        ("missing", None),
    ]
    labels = dict(
        label_by_content(
            create_corpus_df(spark, pages, "url string, html string")
        ).collect()
    )
    assert labels == {
        "good": False,
        "noisy": True,
        "thin": True,
        "spam": True,
        "missing": None,
    }


def test_empty_tables(spark):
    tree = PathTemplateTree.fit(create_corpus_df(spark, [], LABELLED_URLS_SCHEMA))
    assert (
        filter_urls(
            create_corpus_df(spark, [(1, "http://a.test/b")], PAGES_SCHEMA), tree
        )
        .first()
        .verdict
        == "allow"
    )
    assert filter_urls(create_corpus_df(spark, [], PAGES_SCHEMA), tree).count() == 0
