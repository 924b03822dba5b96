"""Drop boilerplate lines by how much of their site carries them.

A line that stands on a large share of a host's pages is navigation, a licence
or a slogan, not content.  A host can only have a few such lines (the lines on
a page divided by the ratio bounds them), so they travel back to the pages as
one short array for each host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.operators.joins import join_terms
from corpusflow.session import materialize, run_dir

BROADCAST_LINES = 1_000_000  # line hashes sent to every task at most, 8 MB

_PARTS = (
    (r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->", "\n"),
    (r"(?i)</?(?:p|div|br|hr|li|ul|ol|nav|article|section|header|footer|main|aside|h[1-6]|title|table|tr|td|th|"
     r"blockquote|pre|form|head|body|html)\b[^>]*>", "\n"),
    (r"<[^>]*>", ""),
)


def html_lines(html: Column) -> Column:
    """The text of an HTML page, one line for each block element."""
    text = html
    for pattern, by in _PARTS:
        text = F.regexp_replace(text, pattern, by)
    return F.btrim(F.regexp_replace(text, r"\s*\n\s*", "\n"), F.lit(" \n\t\r"))


def url_host(url: Column) -> Column:
    """The lower-case host name of a URL."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def boilerplate_lines(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """(site, lines): hashes of the lines on over ``ratio`` of a site's pages and on ``min_pages`` at least.

    ``pages`` has columns site and text.  Hashes are counted within each task
    first, so a site with most of the pages is no single task's work.
    """
    found = pages.select("site", F.explode(F.array_distinct(_line_hashes(F.col("text")))).alias("line"))
    total = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    often = found.groupBy("site", "line").agg(F.count(F.lit(1)).alias("on")).where(F.col("on") >= min_pages)
    return (often.join(total, "site").where(F.col("on") > ratio * F.col("pages"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def _line_hashes(text: Column) -> Column:
    """Hashes of the lines that hold anything but white space."""
    return F.transform(F.filter(F.split(text, "\n"), lambda line: F.trim(line) != ""), lambda line: F.xxhash64(F.trim(line)))


def drop_boilerplate_lines(docs: DataFrame, site: Column, text_col: str = "text", ratio: float = 0.1,
                           min_pages: int = 5) -> DataFrame:
    """Remove boilerplate lines from ``text_col``; all rows and columns stay.

    Adds ``dropped_lines``, the number of lines removed, in place of any
    column of that name.  Lines are compared without outer blanks.  A page
    counts once for a line that it repeats; repeated rows are pages of their
    own.  Pages with a null site form one site; a null text stays null and
    counts as a page without lines.  ``min_pages`` protects small sites, where
    any line is on a large share of the pages.
    """
    names = [c for c in docs.columns if c != "dropped_lines"]
    site, text = F.coalesce(site, F.lit("")).alias("site"), F.col(f"`{text_col}`").alias("text")
    often = materialize(boilerplate_lines(docs.select(site, text), ratio, min_pages), f"{run_dir(docs.sparkSession, 'site-lines')}/often")
    n_lines = often.agg(F.sum(F.size("lines"))).first()[0] or 0
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), site, F.xxhash64(text).alias("spread"))
    # Few lines are sent to every task; otherwise the pages of a site are dealt to several tasks.
    joined = join_terms(keyed, often, "site", "spread", "left", stored=True,
                        broadcast_terms=often.count() if n_lines <= BROADCAST_LINES else 0)
    joined = joined.withColumn("text", F.col(f"row.`{text_col}`")).withColumn("all", F.split("text", "\n"))
    kept = F.filter("all", lambda line: ~F.array_contains("lines", F.xxhash64(F.trim(line))) | (F.trim(line) == ""))
    joined = joined.withColumn("kept", F.when(F.col("lines").isNotNull(), kept).otherwise(F.col("all")))
    text = F.when(F.size("kept") == F.size("all"), F.col("text")).otherwise(F.array_join("kept", "\n"))
    columns = [text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in names]
    dropped = F.coalesce(F.size("all") - F.size("kept"), F.lit(0)).alias("dropped_lines")
    return joined.select(*columns, F.when(F.col("text").isNull(), 0).otherwise(dropped).alias("dropped_lines"))
