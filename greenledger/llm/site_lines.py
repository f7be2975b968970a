"""Removal of boilerplate lines, by how many pages of a site carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenledger.llm.near_duplicates import linked_texts
from greenledger.session import store

#: A line goes if more than this share of its site's pages carry it. MIN_PAGES only tells a repeated line from
#: one that two pages happen to share, so that small sites lose their boilerplate too.
MAX_RATIO = 0.03
MIN_PAGES = 3


def drop_site_lines(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO,
                    min_pages: int = MIN_PAGES) -> DataFrame:
    """`docs` with the lines removed from `text` that are boilerplate on their site.

    A line counts once per page, with the white space around it ignored; blank lines stay. Copies and near copies
    of a text (`near_duplicates`) count as one page, so an article that a site holds many times is no boilerplate.
    So do pages that differ in less than a quarter of their text: what they share goes only if enough other
    pages of the site carry it too.

    All other columns pass through, but `n_chars`, where there is one, follows the new text, and `lines_removed` is
    added. A null text stays null; a text that loses every line becomes empty. Pages with a null site form one
    site.

    A line can only be boilerplate if many pages carry it, so each site keeps few of them: their hashes are
    joined to the pages as one short list per site.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    copies = linked_texts(texts.where("text is not null")).withColumnRenamed("id", "page")
    held = store(docs.select(F.col(site).alias("site"), F.xxhash64("text").alias("page"), F.array_distinct(_hashes(F.col("text"))).alias("lines"))
                 .dropDuplicates(["site", "page"]).join(copies, "page", "left")
                 .select("site", F.coalesce("component", "page").alias("page"), "lines"), "pages")
    pages = held.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    lines = held.select("site", "page", F.explode("lines").alias("line")).where("line is not null").distinct()
    often = store(lines.groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages), "lines")
    common = store(often.join(pages, often["site"].eqNullSafe(pages["site"])).where(F.col("n") > max_ratio * F.col("pages"))
                   .groupBy(often["site"]).agg(F.collect_list("line").alias("_boilerplate")), "boilerplate")
    common = common.withColumnRenamed("site", "_site")
    marked = docs.join(common, docs[site].eqNullSafe(common["_site"]), "left")

    text = F.split("text", "\n")
    pairs = F.filter(F.arrays_zip(text.alias("line"), _hashes(F.col("text")).alias("hash")),
                     lambda x: ~F.coalesce(F.array_contains("_boilerplate", x["hash"]), F.lit(False)))
    found = F.arrays_overlap(_hashes(F.col("text")), F.col("_boilerplate"))
    kept = F.when(found, F.array_join(F.transform(pairs, lambda x: x["line"]), "\n")).otherwise(F.col("text"))
    changed = {"text": kept, "lines_removed": F.when(found, F.size(text) - F.size(pairs)).otherwise(0)}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(found, F.length(kept).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return marked.withColumns(changed).select(*docs.columns, "lines_removed")


def _hashes(text: Column) -> Column:
    """One hash per line; null for a blank line."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))
