"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``id`` and ``root`` (the smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Each round points every id at its smallest neighbour, follows the pointers to their ends, and
    carries on with the links between different ends. A round at least halves what is left."""
    made, roots, step = [], None, 0

    def keep(df: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        made.append(f"{name}-{step}")
        return scratch.table(df, made[-1])

    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = keep(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")))
        while True:
            next_ = near.select(F.col("a").alias("to"), F.col("to").alias("beyond"))
            jumped = keep(near.join(next_, "to").select("a", F.col("beyond").alias("to"), (F.col("beyond") != F.col("to")).alias("moved")))
            near = jumped.select("a", "to")
            if not jumped.where("moved").limit(1).count():
                break
        if roots is None:
            roots = near.select(F.col("a").alias("id"), F.col("to").alias("root"))
        else:
            ends = near.select(F.col("a").alias("root"), "to")
            roots = keep(roots.join(ends, "root", "left").select("id", F.coalesce("to", "root").alias("root")))
        start, end = near.select("a", F.col("to").alias("start")), near.select(F.col("a").alias("b"), F.col("to").alias("end"))
        links = keep(
            links.join(start, "a").join(end, "b").where("start != end")
            .select(F.least("start", "end").alias("a"), F.greatest("start", "end").alias("b")).distinct()
        )
        if not links.limit(1).count():
            final = scratch.table(roots, name)
            scratch.drop(*made)
            return final


def merge_components(roots: DataFrame | None, links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``roots`` with the components that the new ``links`` (``a``, ``b``) join put together. Works on
    the components' roots, so its cost follows the new links."""
    if roots is None:
        return connected_components(links, scratch, name)
    a, b = (roots.select(F.col("id").alias(x), F.col("root").alias(f"{x}_root")) for x in "ab")
    ends = links.join(a, "a", "left").join(b, "b", "left").select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
    tops = connected_components(scratch.table(ends.distinct(), f"{name}-links"), scratch, f"{name}-tops")
    moved = roots.join(tops.select(F.col("id").alias("root"), F.col("root").alias("top")), "root", "left")
    fresh = tops.join(roots.select("id"), "id", "left_anti")
    return scratch.table(moved.select("id", F.coalesce("top", "root").alias("root")).union(fresh.select("id", "root")), name)
