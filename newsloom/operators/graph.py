"""PageRank, communities and connected components as loops of joins and aggregations.

A graph is a table of `links` (src, dst, weight) between bigint nodes that holds every edge in both
directions. Each loop writes its state to scratch, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

from newsloom.operators.joins import fits_broadcast, lookup_join
from newsloom.sources.scratch import SizedFrame, materialize

_CHECKPOINT_INTERVAL = 8


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Turn undirected (src, dst, weight) edges into links."""
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "double(weight) AS weight"
    )


def pagerank(
    links: SizedFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Give each `node` its weighted PageRank `score` and its `degree`.

    The walk on an undirected graph has real eigenvalues, so Chebyshev acceleration applies. It
    needs a quarter of the steps of power iteration, and their number is known beforehand.
    """
    nodes = materialize(links.frame.groupBy("src").agg(expr("sum(weight) AS strength")))
    count = max(nodes.rows, 1)
    # A link without a share leads from each node to itself and carries its last two scores along.
    flows = materialize(
        lookup_join(links.frame, nodes, "src")
        .selectExpr("src", "dst", "weight / strength AS share")
        .union(nodes.frame.selectExpr("src", "src", "NULL"))
    )
    scores = nodes.frame.selectExpr("src", f"1D / {count} AS score", "0D AS previous")
    written: list[SizedFrame] = []
    steps = math.ceil(math.acosh(1 / tolerance) / math.acosh(1 / damping))
    for step, boost in enumerate(_chebyshev_weights(damping, steps), 1):
        if fits_broadcast(flows):
            moving = scores.join(broadcast(flows.frame), "src")
        else:
            moving = lookup_join(flows.frame, nodes.bounding(scores), "src")
        plain = f"{(1 - damping) / count}D + {damping}D * sum(share * score)"
        scores = moving.groupBy(expr("dst AS src")).agg(
            expr(
                f"{boost}D * ({plain}) + {1 - boost}D * sum(if(share IS NULL, previous, 0)) AS score"
            ),
            expr("sum(if(share IS NULL, score, 0)) AS previous"),
            expr("count(share) AS degree"),
        )
        if step < steps and (
            step % _CHECKPOINT_INTERVAL == 0 or not fits_broadcast(flows)
        ):
            written.append(materialize(scores))
            scores = written[-1].frame
            if len(written) > 1:
                written.pop(0).release()
    return scores.selectExpr("src AS node", "degree", "score")


def _chebyshev_weights(radius: float, steps: int) -> Iterator[float]:
    yield 1.0
    boost = 2.0
    for _ in range(steps - 1):
        boost = 1 / (1 - radius**2 * boost / 4)
        # Any boost leaves the solution alone. Rounded ones soon repeat, and then so does the compiled code.
        yield math.ceil(boost * 1000) / 1000


def communities(links: SizedFrame, min_gain: float = 0.005) -> DataFrame:
    """Give each `node` the `label` of a connected community, by greedy modularity in parallel.

    At each level every community picks the neighbour that it gains most by joining, and moves
    there if that one is heavier and stays put. The graph is then contracted. The loop ends when a
    level adds less than `min_gain` to the modularity.
    """
    nodes = materialize(
        _weighted_degrees(links.frame), total="coalesce(sum(strength), 1D)"
    )
    total = nodes.totals["total"]
    levels: list[SizedFrame] = []
    while True:
        strengths = nodes.bounding(_weighted_degrees(links.frame)) if levels else nodes
        wishes = nodes.bounding(_propose_merges(links.frame, strengths, total))
        moves = materialize(
            _filter_improving_moves(wishes, total), gain="coalesce(sum(gain), 0D)"
        )
        levels.append(
            moves.bounding(moves.frame.selectExpr("src AS label", "dst AS target"))
        )
        if 2 * moves.totals["gain"] / total <= min_gain:
            return _relabel_nodes(
                nodes.frame.selectExpr("src AS node", "src AS label"), "label", levels
            )
        contracted = materialize(_contract_graph(links.frame, levels[-1]))
        if len(levels) > 1:
            links.release()
        links = contracted


def _weighted_degrees(links: DataFrame) -> DataFrame:
    return links.groupBy("src").agg(expr("sum(weight) AS strength"))


def _propose_merges(links: DataFrame, strengths: SizedFrame, total: float) -> DataFrame:
    """List the communities whose best neighbour is heavier. Both ends break ties alike, so one always moves."""
    for end in ("src", "dst"):
        links = lookup_join(
            links, strengths.bounding(strengths.frame.toDF(end, f"{end}_strength")), end
        )
    return (
        links.selectExpr(
            "*", f"weight - src_strength * dst_strength / {total}D AS gain"
        )
        .where("src != dst AND gain > 0")
        .groupBy("src", "src_strength")
        .agg(
            expr(
                "max(struct(gain, xxhash64(src ^ dst) AS lot, dst, dst_strength)) AS best"
            )
        )
        .select("src", "src_strength", "best.*")
        .where(
            "dst_strength > src_strength OR (dst_strength = src_strength AND dst > src)"
        )
    )


def _filter_improving_moves(wishes: SizedFrame, total: float) -> DataFrame:
    """Grant the moves that still gain when all who want to join the same community do so at once.

    The keenest is always let in. Without this check a hub would swallow the graph in one level.
    """
    leaving = wishes.bounding(wishes.frame.selectExpr("src AS dst"))
    followers = lookup_join(wishes.frame, leaving, "dst", "left_anti")
    crowds = wishes.frame.groupBy("dst").agg(
        expr("sum(src_strength) AS crowd"),
        expr("max(struct(gain, src)).src AS keenest"),
    )
    still_gains = f"gain > src_strength * (crowd - src_strength) / {2 * total}D"
    return lookup_join(followers, wishes.bounding(crowds), "dst").where(
        f"src = keenest OR {still_gains}"
    )


def connected_components(links: SizedFrame) -> DataFrame:
    """Give each linked `node` a `label` that it shares with exactly the nodes it is connected to.

    Every node merges into its least neighbour, and the graph is contracted until no link is left.
    The first level compares ids, which settles stars around a least id at once. Each later one
    compares a new hash: such randomized contraction (Bögeholz et al., 2020) takes logarithmically
    many levels, even on a chain.
    """
    levels: list[SizedFrame] = []
    remaining = links
    while remaining.rows or not levels:
        lot = f"xxhash64({{}}, {len(levels)})" if levels else "{}"
        src, dst = (
            f"struct({lot.format(end)} AS lot, {end} AS node)" for end in ("src", "dst")
        )
        by_node = remaining.frame.groupBy(expr("src AS label"))
        levels.append(
            materialize(by_node.agg(expr(f"min(least({src}, {dst})).node AS target")))
        )
        contracted = materialize(
            _contract_graph(remaining.frame, levels[-1]).where("src != dst")
        )
        if remaining is not links:
            remaining.release()
        remaining = contracted

    # Levels shrink, so they are put together from the last one back.
    final = levels.pop()
    for level in reversed(levels):
        final = level.bounding(
            _relabel_nodes(level.frame, "target", [final]).select("label", "target")
        )
    return final.frame.toDF("node", "label")


def _contract_graph(links: DataFrame, moves: SizedFrame) -> DataFrame:
    moved = _relabel_nodes(_relabel_nodes(links, "src", [moves]), "dst", [moves])
    return moved.groupBy("src", "dst").agg(expr("sum(weight) AS weight"))


def _relabel_nodes(
    rows: DataFrame, column: str, levels: Sequence[SizedFrame]
) -> DataFrame:
    """Replace the node in `column` by its target at each level in turn; a node without one stays."""
    for moves in levels:
        joined = lookup_join(
            rows, moves.bounding(moves.frame.toDF(column, "_target")), column, "left"
        )
        rows = joined.withColumn(column, coalesce("_target", column)).drop("_target")
    return rows
