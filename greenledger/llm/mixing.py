"""Mixing sources to target weights by pivotal rounding, in DataFrame functions only.

Each source gets a target number of words, and so each of its documents an expected number of copies,
the same for all. The whole part of that number is taken as it is. The fraction is rounded by the pivotal
method: two documents meet, and one hands the other mass, in words, until one of them is wholly in or
wholly out; chance decides who hands over, so that expectations stay. The other one meets the next.

Documents meet in groups of about `GROUP`, each group leaves one undecided document, and those meet in
groups again, up to one per source. Mass is never lost on the way, so a source misses its target by less
than one document, whatever share of all rows it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenledger.session import store

GROUP = 128
MAX_COPIES = 3
WEIGHTS = (1, 2, 3)

_WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                seed: int = 0, carry: tuple[str, ...] = ()) -> DataFrame:
    """Choose copies of the documents of `docs` (doc_id, source, text) so that sources reach their targets.

    Sources in code point order, a null source last, weigh `weights` in turn and share the words of all
    documents. A target stops at `max_copies` times the source's own words, and what is over goes to the
    others by weight.

    Returns doc_id, size (words; 0 for a null or empty text, which is never taken), source_size, target (both
    of the source), copies and taken (copies x size), one row per input row. The same input and seed give the
    same copies. Rows with the same doc_id are documents of their own. The columns named in `carry` pass through;
    where many rows share a doc_id or have none, a key of the rows among them spreads the work. Others are ignored.
    """
    sized = store(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
                              .cast("long").alias("size"), *carry), "sizes")
    targets = store(source_targets(sized, weights, max_copies), "targets")
    rate = F.least(F.lit(float(max_copies)), F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    planned = (sized.join(targets, sized["source"].eqNullSafe(targets["source"]), "left")
               .select("doc_id", "size", "source_size", "target", "rank", *carry, F.floor(rate).alias("whole"),
                       (rate - F.floor(rate)).alias("part"), "n_docs"))
    decided = "doc_id", "size", "source_size", "target", "whole", *carry
    surely = planned.where("part = 0 or size = 0").select(*decided, F.lit(0).alias("more"))
    return (surely.union(_rounded(planned.where("part > 0 and size > 0"), decided, seed))
            .select("doc_id", "size", "source_size", "target", (F.col("whole") + F.col("more")).alias("copies"), *carry)
            .withColumn("taken", F.col("copies") * F.col("size")))


def source_targets(sized: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """Target words of each source of `sized` (source, size), with its rank, source_size and n_docs.

    Sources whose limit per weight is lowest fill up first; the rest share what remains. The windows run
    over one row per source.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
               .withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1))
               .withColumn("cap", F.col("source_size") * max_copies))
    filled = F.coalesce(F.sum("cap").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - filled) / open_weight
    return (sources.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "rank", "level")))
                        .over(everything)["level"])
            .select("source", "rank", "source_size", "n_docs",
                    F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _rounded(parts: DataFrame, decided: tuple[str, ...], seed: int) -> DataFrame:
    """Round the fraction `part` of every row to 0 or 1 more copies."""
    chance = lambda *key: F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 53)) / float(1 << 53)
    carry = [c for c in parts.columns if c in decided[5:]]  # tells rows apart that share a doc_id or have none
    most = parts.agg(F.max("n_docs")).first()[0] or 0
    rows = parts.select("rank", F.floor(chance(F.lit("group"), "doc_id", *carry) * F.ceil(F.col("n_docs") / GROUP)).alias("group"),
                        F.struct(*decided, (F.col("part") * F.col("size")).alias("mass")).alias("doc"))
    groups, out = -(-most // GROUP), []
    for level in range(64):
        draw = F.struct(chance(F.lit(level), "doc.doc_id", "doc.size").alias("draw"), "doc")
        met = store(rows.groupBy("rank", "group").agg(F.sort_array(F.collect_list(draw)).alias("docs"))
                    .select("rank", "group", _meet(F.col("docs"), decided).alias("met")), "rounds")
        out.append(met.select(F.explode("met.done").alias("doc")).select("doc.*"))
        rows = met.select("rank", F.floor(F.col("group") / GROUP).alias("group"), F.col("met.open").alias("doc"))
        if groups <= 1:
            break
        groups = -(-groups // GROUP)
    last = (chance(F.lit("last"), "doc.doc_id") * F.col("doc.size") < F.col("doc.mass")).cast("int")
    found = rows.select(*(F.col(f"doc.{c}") for c in decided), last.alias("more"))
    for part in out:
        found = found.union(part)
    return found


def _meet(docs: Column, decided: tuple[str, ...]) -> Column:
    """Let the documents of a sorted array meet one after the other: (open document, decided documents)."""

    def settled(doc: Column, more: int) -> Column:
        return F.struct(*(doc[c].alias(c) for c in decided), F.lit(more).alias("more"))

    def left_with(doc: Column, mass: Column) -> Column:
        return F.struct(*(doc[c].alias(c) for c in decided), mass.alias("mass"))

    def step(state: Column, drawn: Column) -> Column:
        held, new = state["open"], drawn["doc"]
        both = held["mass"] + new["mass"]
        to_new = F.least(held["mass"], new["size"] - new["mass"])
        to_held = F.least(new["mass"], held["size"] - held["mass"])
        new_gains = drawn["draw"] * (to_new + to_held) < to_held
        gainer, giver = F.when(new_gains, new).otherwise(held), F.when(new_gains, held).otherwise(new)
        fits = both <= gainer["size"]
        return F.struct(
            F.when(fits, left_with(gainer, both)).otherwise(left_with(giver, both - gainer["size"])).alias("open"),
            F.concat(state["done"], F.array(F.when(fits, settled(giver, 0)).otherwise(settled(gainer, 1)))).alias("done"))

    first = docs[0]["doc"]
    none = F.filter(F.array(settled(first, 0)), lambda _: F.lit(False))
    return F.aggregate(F.slice(docs, 2, F.greatest(F.size(docs) - 1, F.lit(0))), F.struct(first.alias("open"), none.alias("done")), step)
