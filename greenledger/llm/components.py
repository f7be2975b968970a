"""Connected components of a graph given as links, by repeated star joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.session import store


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, as (id, component).

    `links` holds pairs of ids (a, b); order, repeats and links of an id to itself do not matter, and
    links with a null end are ignored. Ids without a link to another id are absent from the result.

    Each pass ties every id's neighbours to the smallest of them, first the larger ones, then the
    smaller ones, until each component is a star around its smallest id. Passes grow at most with the
    logarithm of the number of ids. Before links are sent on, each task ties those it has into stars, so repeated
    and roundabout links go early. Groups are formed by aggregates and joins, which split a large star over tasks.
    """
    edges = store(_within_tasks(_downward(links.select("a", "b"))).distinct(), "links")
    while _unfinished(edges):
        edges = store(_within_tasks(_tie_smaller(_tie_larger(edges))).distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _unfinished(edges: DataFrame) -> bool:
    """Whether some id has several smaller neighbours, or both smaller and larger ones."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return not ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def stars(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Links (a, b) that tie each id to the smallest one that it can reach over the given links."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(ids))
    while True:
        a, b = least[a], least[b]
        apart = a != b
        if not apart.any():
            break
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(least, a, b)
        while (further := least[least]).tobytes() != least.tobytes():
            least = further
    tied = np.flatnonzero(least != np.arange(len(ids)))
    return pa.RecordBatch.from_pydict({"a": pa.array(ids[tied], type=pa.int64()), "b": pa.array(ids[least[tied]], type=pa.int64())})


def _within_tasks(edges: DataFrame) -> DataFrame:
    def tied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield stars(batch["a"].to_numpy(), batch["b"].to_numpy())
    return edges.mapInArrow(tied, "a long, b long")


def _downward(edges: DataFrame) -> DataFrame:
    """The links between different ids, with the larger id first."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every id to the smallest id around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return _downward(edges.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a")
                     .select(F.col("v").alias("a"), F.col("m").alias("b")))


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Tie every id and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return _downward(edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .union(least))
