"""Redirect-graph maintenance: closure, cycles, double and broken redirects.

The redirect table is a function ``source -> target``. Chains are followed by
pointer doubling: every round joins the pointer table with itself, so a chain
of length L is resolved in about log2(L) rounds of distributed joins, never by
walking chains on the driver. Each round's table is checkpointed to the shared
checkpoint folder to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.config import DEFAULT_LINK_PREFIX, checkpoint_dir
from linkcorpus.operators.links import page_title_key


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def redirect_closure(redirects: DataFrame) -> DataFrame:
    """Follow every redirect to its final destination: ``source, final_target, hops, cyclic``.

    A chain that would repeat a value is cyclic (self-redirects included), with
    null ``final_target`` and ``hops``. Matching is exact.
    """
    r = redirects.select("source", "target")
    sources = r.select(F.col("source").alias("__s"))
    state = r.join(sources, r["target"] == sources["__s"], "left").select(
        "source",
        F.col("target").alias("cur"),
        F.lit(1).cast("int").alias("hops"),
        F.col("__s").isNull().alias("done"),
    )
    state = _checkpointed(state)
    # Stop when a round finishes no chain: a chain that is still open then can
    # never finish (after round r every node within 2^r hops of a chain end is
    # finished, so an open finite chain always finishes one more node per round).
    pending = state.where(~F.col("done")).count()
    while pending > 0:
        nxt = state.select(
            F.col("source").alias("__s"), F.col("cur").alias("__cur"), F.col("hops").alias("__h"), F.col("done").alias("__d")
        )
        open_rows = state.where(~F.col("done")).join(nxt, F.col("cur") == F.col("__s"), "inner").select(
            "source", F.col("__cur").alias("cur"), (F.col("hops") + F.col("__h")).alias("hops"), F.col("__d").alias("done")
        )
        state = _checkpointed(state.where(F.col("done")).unionByName(open_rows))
        still = state.where(~F.col("done")).count()
        if still == pending:
            break
        pending = still
    return state.select(
        "source",
        F.when(F.col("done"), F.col("cur")).alias("final_target"),
        F.when(F.col("done"), F.col("hops")).alias("hops"),
        (~F.col("done")).alias("cyclic"),
    )


def redirect_cycles(redirects: DataFrame) -> DataFrame:
    """Each cycle of redirects as its sorted member sources and size.

    After enough doubling rounds every pointer of a cyclic chain sits on the
    cycle; the cycle's label is the smallest member, found by doubling along the
    cycle, and members are gathered per label (one row per cycle, which is the
    output itself).
    """
    r = redirects.select("source", "target")
    closure = redirect_closure(r)
    cyclic = closure.where("cyclic").select("source")
    # (v, p, m): p is v moved 2^k steps, m the smallest node on that walk.
    edges = r.join(cyclic, "source").select(F.col("source").alias("v"), F.col("target").alias("p"))
    state = edges.select("v", "p", F.least("v", "p").alias("m"))
    n = edges.count()
    hops = 1
    state = _checkpointed(state)
    while hops < max(n, 1):
        nxt = state.select(F.col("v").alias("__v"), F.col("p").alias("__p"), F.col("m").alias("__m"))
        state = _checkpointed(
            state.join(nxt, F.col("p") == F.col("__v")).select(
                "v", F.col("__p").alias("p"), F.least("m", "__m").alias("m")
            )
        )
        hops *= 2
    # After >= n hops the pointer p is on the cycle; p's reachable set is the cycle.
    on_cycle = state.select(F.col("p").alias("v")).distinct()
    labels = state.join(on_cycle, "v").select("v", "m")
    return (
        labels.groupBy("m")
        .agg(F.array_sort(F.collect_set("v")).alias("members"))
        .select("members", F.size("members").cast("int").alias("size"))
    )


def double_redirects(redirects: DataFrame) -> DataFrame:
    """Redirects whose target is itself a source: ``source, target, next_target``."""
    nxt = redirects.select(F.col("source").alias("__s"), F.col("target").alias("next_target"))
    return redirects.join(nxt, F.col("target") == F.col("__s")).select("source", "target", "next_target")


def broken_redirects(redirects: DataFrame, pages: DataFrame, link_prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """Redirects whose target names no page title (prefix removed, cut before ``#``)."""
    keyed = redirects.withColumn("__title", page_title_key(F.col("target"), link_prefix))
    titles = pages.select(F.col("title").alias("__title")).distinct()
    return keyed.join(titles, "__title", "left_anti").select("source", "target")
