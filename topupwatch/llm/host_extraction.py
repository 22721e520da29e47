"""Extract the main text of web pages using per-host consensus.

Scoring a page in isolation is unreliable: a long teaser may outscore a short article. However, a
site's pages share a few layouts. Each page therefore votes for the path of its highest-scoring
container, the votes are aggregated per host, and a second pass extracts every page using the
consensus paths. Voting shuffles only hosts and paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from topupwatch.llm.html_blocks import Page
from topupwatch.llm.tasks import make_row_udf
from topupwatch.llm.urls import host_name
from topupwatch.operators.joins import lookup_join
from topupwatch.session import materialize, scratch_tables

_RESULT_COLUMN_TYPES = {
    "text": "string",
    "content_path": "string",
    "by_consensus": "boolean",
}


def find_consensus_paths(
    pages: DataFrame,
    min_votes: int = 2,
    min_share: float = 0.25,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return the consensus ``paths`` per ``host``, ordered by descending votes and then by path.

    A path needs at least ``min_votes`` votes and ``min_share`` of its host's total, which bounds
    the number of paths per host. Each row counts as one vote, unless it has no host or no text.
    """
    best_path = make_row_udf(_find_best_content_path, "string")(html).alias("path")
    page_votes = pages.select(host_name(col(url)).alias("host"), best_path)
    with scratch_tables(pages.sparkSession, "host-votes") as write_scratch:
        votes = write_scratch(
            page_votes.groupBy("host", "path").agg(count("*").alias("votes"))
        ).dropna()
        totals = write_scratch(votes.groupBy("host").agg(F.sum("votes").alias("total")))
        candidates = lookup_join(
            votes.filter(col("votes") >= min_votes), totals, ["host"]
        )
        consensus = candidates.filter(col("votes") >= min_share * col("total"))
        ranked = sort_array(collect_list(struct(-col("votes"), "path")))
        return materialize(
            consensus.groupBy("host").agg(ranked.path.alias("paths")), "host-paths"
        )


def extract_main_text(
    pages: DataFrame,
    paths: DataFrame | None = None,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add each page's main ``text``, its ``content_path`` and a ``by_consensus`` flag.

    ``paths`` defaults to the result of ``find_consensus_paths`` on these pages. Each page uses the
    first of its host's paths that yields text. If it contains none of those paths, or has no host,
    it falls back to its own highest-scoring container. Menus, headers, footers, sidebars, notices,
    ads, forms, comments and hidden elements are removed. Character references are decoded, and
    whitespace and block boundaries are collapsed to a single space.

    Null and empty pages yield empty text. Duplicate rows are preserved, as are other columns unless
    an output column shares their name.
    """
    paths = find_consensus_paths(pages, url=url, html=html) if paths is None else paths
    pages_with_host = pages.select(
        struct("*").alias("page"), host_name(col(url)).alias("host")
    )
    extract_udf = make_row_udf(
        _extract_page_text, ", ".join(map(" ".join, _RESULT_COLUMN_TYPES.items()))
    )
    result = extract_udf(col("page")[html], "paths")
    return lookup_join(pages_with_host, paths, ["host"]).select(
        *(
            col("page")[name].alias(name)
            for name in pages.drop(*_RESULT_COLUMN_TYPES).columns
        ),
        *(result[name].alias(name) for name in _RESULT_COLUMN_TYPES),
    )


def _find_best_content_path(markup: str | None) -> str | None:
    container = Page(markup or "").best_container()
    return container.path if container.prose else None


def _extract_page_text(
    markup: str | None, paths: list[str] | None
) -> tuple[str, str, bool]:
    page = Page(markup or "")
    matches = [
        (text, path) for path in paths or () if (text := page.text_at(path)) is not None
    ]
    if matches:
        return *max(matches, key=lambda match: match[0] != ""), True
    fallback_path = page.best_container().path
    return page.text_at(fallback_path), fallback_path, False
