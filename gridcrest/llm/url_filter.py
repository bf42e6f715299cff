"""Allow or block URLs using explicit rules and per-host path templates learned from labelled pages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_position,
    array_remove,
    arrays_overlap,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from gridcrest.functions.parsing import evaluate_once
from gridcrest.llm.execution import ScratchSpace, broadcast_if_small
from gridcrest.llm.words import bind, lower_ascii, words
from gridcrest.session import checkpoint

# Patterns for the variable parts of a path, and the placeholders that replace them.
PLACEHOLDER_PATTERNS = (
    (r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}", "{id}"),
    (r"\d+", "{n}"),
)
WILDCARD = "*"

_NODE_KEYS = ["host", "template"]
_POSITION_KEYS = [*_NODE_KEYS, "place"]

# Keywords that indicate gambling, drug and adult spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "jackpot",
    "lottery",
    "pills",
    "porn",
    "viagra",
)


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PathTemplateTree:
    """Per-host radix tree of path templates such as `/*/tag/{n}`, each with its bad-page rate (purity).

    Single-child chains are compressed into one edge, so cost scales with a path's branch points, not its length.
    `levels` groups edges by the number of branch points above them. Each edge has its starting `host` and `template`,
    that `node`'s counts and prior, and the `steps` to the next branch point.
    """

    levels: Sequence[DataFrame]
    prior_weight: float

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        min_support: int = 5,
        min_z: float = 3.0,
        prior_weight: float = 5.0,
    ) -> PathTemplateTree:
        """Build each host's tree level by level, with no depth limit, from rows of `url` and boolean `bad`.

        A branch keeps its segment if it has at least `min_support` labelled URLs and its bad-page rate differs from
        its siblings' by more than `min_z` standard errors. All other siblings and their subtrees are merged into `*`.
        A node's purity is smoothed towards that of its siblings, and a host's towards the global rate, using a
        pseudo-count of `prior_weight` URLs.

        Rows without a label or host are ignored. Each distinct URL counts once, using its mean label.
        """
        urls = (
            labelled_urls.groupBy("url")
            .agg(avg(col("bad").cast("int")).alias("n_bad"))
            .dropna()
        )
        paths = urls.select(
            _extract_host().alias("host"), _path_segments().alias("segments"), "n_bad"
        )
        paths = paths.filter(col("host") != "").withColumns(
            {"n": lit(1), "template": lit("")}
        )
        is_significant = (col("n") >= min_support) & _differs_from_siblings(min_z)

        with ScratchSpace(labelled_urls.sparkSession, "path-templates") as scratch:
            paths = scratch.store(
                paths.groupBy(*_NODE_KEYS, "segments").agg(*_count_aggregates())
            )
            global_prior = lit(
                paths.agg(F.sum("n_bad") / F.sum("n")).first()[0] or 0.0
            ).alias("prior")
            nodes, levels = (
                scratch.store(
                    paths.groupBy(_NODE_KEYS).agg(
                        struct(*_count_aggregates(), global_prior).alias("node")
                    )
                ),
                [],
            )
            while True:
                branches = _build_branches(paths, nodes, is_significant, scratch)
                levels.append(checkpoint(_build_edges(nodes, branches)))
                edge_ends = levels[-1].select(
                    *_NODE_KEYS,
                    size("steps").alias("place"),
                    concat_ws("/", "template", "steps.child").alias("fork"),
                    _descendant_stats(col("node"), col("steps"), prior_weight).alias(
                        "parent"
                    ),
                )
                child_branches = scratch.store(
                    branches.join(edge_ends, _POSITION_KEYS).withColumn(
                        "next", concat_ws("/", "fork", "child")
                    )
                )
                if child_branches.isEmpty():
                    return cls(levels, prior_weight)
                child_stats = _descendant_stats(
                    any_value("parent"),
                    array(struct(*_count_aggregates())),
                    prior_weight,
                ).alias("node")
                nodes = scratch.store(
                    child_branches.groupBy("host", col("next").alias("template")).agg(
                        child_stats
                    )
                )
                branching_paths = paths.join(
                    edge_ends.select(_POSITION_KEYS), _NODE_KEYS
                ).withColumn("segment", get("segments", "place"))
                next_level_columns = {
                    "template": col("next"),
                    "segments": _segments_after(col("place") + 1),
                }
                matched_paths = branching_paths.join(
                    child_branches.select(*_NODE_KEYS, "segment", "next"),
                    [*_NODE_KEYS, "segment"],
                )
                paths = scratch.store(
                    matched_paths.withColumns(next_level_columns).select(paths.columns)
                )

    def match(self, pages: DataFrame) -> DataFrame:
        """Return `page_id`, `host`, `path`, and the `template` and `purity` of the deepest node matching each `url`.

        The last two are null for hosts with no labelled pages. Only rows that reach a branch point enter its join.
        """
        df = pages.select(
            "page_id",
            _extract_host().alias("host"),
            _extract_path().alias("path"),
            _path_segments().alias("segments"),
        )
        df = df.withColumns(
            {"template": lit(None).cast("string"), "purity": lit(None).cast("double")}
        )
        root_edges = _build_edge_lookup(self.levels[0]).drop("template")
        df = self._follow(df.join(root_edges, "host", "left"))
        completed_dfs = []
        for edges in self.levels[1:]:
            df = checkpoint(df)
            has_more_segments = size("segments") > 0
            completed_dfs.append(df.filter(~has_more_segments))
            df = self._follow(
                _follow_edge(df.filter(has_more_segments), _build_edge_lookup(edges))
            )
        return reduce(DataFrame.union, completed_dfs, df).drop("segments")

    def _follow(self, df: DataFrame) -> DataFrame:
        """Traverse each row's `edge` while its `segments` match, keeping the remaining segments only on a full match."""
        # Truncate the edge to the row's remaining path length to bound per-row work.
        truncated_steps = evaluate_once(
            F.slice("edge.steps", 1, size("segments"))
        ).alias("steps")
        start_template = col("edge.template").alias("start")
        df = df.select(
            "page_id",
            "host",
            "path",
            "template",
            "purity",
            "segments",
            start_template,
            "edge.node",
            truncated_steps,
        )
        step_matches = zip_with(
            "steps",
            "segments",
            lambda step, segment: step["child"].isin(segment, WILDCARD),
        )
        first_mismatch = array_position(step_matches, False).cast("int")
        matched_steps = when(
            first_mismatch > 0, F.slice("steps", 1, first_mismatch - 1)
        ).otherwise(col("steps"))
        node = _descendant_stats(col("node"), matched_steps, self.prior_weight)
        purity = bind(
            node,
            lambda stats: _smoothed_rate(
                stats["n_bad"], stats["n"], stats["prior"], self.prior_weight
            ),
        )
        template = when(
            isnotnull("start"), concat_ws("/", "start", matched_steps["child"])
        )
        return df.select(
            "page_id",
            "host",
            "path",
            coalesce(template, "template").alias("template"),
            coalesce(purity, "purity").alias("purity"),
            when(first_mismatch == 0, _segments_after(size("steps")))
            .otherwise(array())
            .alias("segments"),
        )


def filter_urls(
    pages: DataFrame,
    tree: PathTemplateTree,
    rules: Sequence[UrlRule] = (),
    max_purity: float = 0.6,
) -> DataFrame:
    """Return `PathTemplateTree.match` output plus the longest matching `rule` (first listed on ties) and a `verdict`.

    A matching rule takes precedence. Otherwise, a URL is blocked if its template's purity exceeds `max_purity`.
    A null URL, or one without `://`, has an empty host and path and is allowed. Each input row produces one output
    row, even if its ID is null or duplicated. Other columns are ignored. Empty input produces an empty result.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    matched_rule = coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
    template_verdict = when(col("purity") > max_purity, "block").otherwise("allow")
    return tree.match(pages).withColumns(
        {
            "rule": matched_rule["name"],
            "verdict": coalesce(matched_rule["verdict"], template_verdict),
        }
    )


def label_by_content(
    pages: DataFrame,
    min_chars: int = 200,
    max_noise_percent: int = 3,
    spam_words: Sequence[str] = SPAM_WORDS,
) -> DataFrame:
    """Label fetched pages (`url`, `html`) as `bad` if their visible text is too short, noisy or contains a spam word.

    Individual labels are often wrong, so a template is blocked only when most of its labels agree.
    Pages with null HTML get a null label.
    """
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
    )

    def is_bad(text: Column) -> Column:
        n_noise_chars = regexp_count(text, lit("[#*$%&|<>!]"))
        is_spam = arrays_overlap(words(text), lit(list(spam_words)))
        return (
            (length(text) < min_chars)
            | (100 * n_noise_chars.cast("long") > max_noise_percent * length(text))
            | is_spam
        )

    return pages.select(
        "url", bind(regexp_replace("html", markup_pattern, ""), is_bad).alias("bad")
    )


def _extract_host() -> Column:
    return lower_ascii(regexp_extract(coalesce("url", lit("")), r"://([^/?#]*)", 1))


def _extract_path() -> Column:
    return regexp_extract(coalesce("url", lit("")), r"://[^/?#]*([^?#]*)", 1)


def _path_segments() -> Column:
    path = _extract_path()
    for pattern, placeholder in PLACEHOLDER_PATTERNS:
        path = regexp_replace(path, pattern, placeholder)
    return array_remove(split(path, "/"), "")


def _segments_after(n_consumed: Column) -> Column:
    return F.slice("segments", n_consumed + 1, size("segments"))


def _count_aggregates() -> list[Column]:
    return [F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")]


def _smoothed_rate(
    n_bad: Column, n: Column, prior: Column, prior_weight: float
) -> Column:
    return (n_bad + prior_weight * prior) / (n + prior_weight)


def _descendant_stats(node: Column, steps: Column, prior_weight: float) -> Column:
    """Return the counts and prior of the descendant reached by following `steps` from `node`."""

    def compute_child_stats(parent: Column, step: Column) -> Column:
        prior = _smoothed_rate(
            parent["n_bad"] - step["n_bad"],
            parent["n"] - step["n"],
            parent["prior"],
            prior_weight,
        )
        return struct(
            step["n"].alias("n"), step["n_bad"].alias("n_bad"), prior.alias("prior")
        )

    return aggregate(
        steps,
        node.cast("struct<n: long, n_bad: double, prior: double>"),
        compute_child_stats,
    )


def _differs_from_siblings(min_z: float) -> Column:
    """Run a two-proportion z-test of a branch against the rest of its `parent`. Passes if there are no other URLs."""
    n = col("n")
    n_rest = col("parent.n") - col("n")
    pooled_rate = col("parent.n_bad") / col("parent.n")
    excess = col("n_bad") - n * pooled_rate
    variance = pooled_rate * (1 - pooled_rate) * n * n_rest / col("parent.n")
    return (n_rest == 0) | (excess * excess > min_z**2 * variance)


def _build_branches(
    paths: DataFrame, nodes: DataFrame, is_significant: Column, scratch: ScratchSpace
) -> DataFrame:
    """Return the counts and assigned `child` for each `segment` at each position (`place`) below each node.

    Parent counts include all URLs that reach the previous position, which is only valid up to the first branch point.
    """
    segments = paths.select(
        *_NODE_KEYS, "n", "n_bad", posexplode("segments").alias("place", "segment")
    )
    branches = scratch.store(
        segments.groupBy(*_POSITION_KEYS, "segment").agg(*_count_aggregates())
    )
    prev_position_counts = (
        branches.withColumn("place", col("place") + 1)
        .groupBy(_POSITION_KEYS)
        .agg(*_count_aggregates())
    )
    parents = prev_position_counts.union(
        nodes.select(*_NODE_KEYS, lit(0), "node.n", "node.n_bad")
    )
    branches_with_parent = branches.join(
        parents.select(*_POSITION_KEYS, struct("n", "n_bad").alias("parent")),
        _POSITION_KEYS,
    )
    child = when(is_significant, col("segment")).otherwise(WILDCARD)
    return scratch.store(branches_with_parent.withColumn("child", child).drop("parent"))


def _build_edges(nodes: DataFrame, branches: DataFrame) -> DataFrame:
    """Add `steps` to each node: the single `child` and counts at each position before its first branch point."""
    positions = branches.groupBy(_POSITION_KEYS).agg(
        F.min("child").alias("child"),
        F.max("child").alias("last"),
        *_count_aggregates(),
    )
    has_forked = bool_or(col("child") != col("last")).over(
        Window.partitionBy(_NODE_KEYS).orderBy("place")
    )
    steps = sort_array(
        collect_list(when(~col("has_forked"), struct("place", "child", "n", "n_bad")))
    )
    chains = (
        positions.withColumn("has_forked", has_forked)
        .groupBy(_NODE_KEYS)
        .agg(steps.alias("steps"))
    )
    return nodes.join(chains, _NODE_KEYS, "left").withColumn(
        "steps", coalesce("steps", array())
    )


def _build_edge_lookup(edges: DataFrame) -> DataFrame:
    return broadcast_if_small(
        edges.select(*_NODE_KEYS, struct("template", "node", "steps").alias("edge"))
    )


def _follow_edge(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Consume each row's next segment and look up its `edge`, falling back to the wildcard edge, or null if neither."""
    for match_type, child in {
        "own": col("segments")[0],
        "merged": lit(WILDCARD),
    }.items():
        df = df.withColumn(match_type, concat_ws("/", "template", child))
        df = df.join(
            edges.toDF("host", match_type, f"{match_type}_edge"),
            ["host", match_type],
            "left",
        )
    return df.withColumns(
        {
            "edge": coalesce("own_edge", "merged_edge"),
            "segments": _segments_after(lit(1)),
        }
    )
