"""The smallest range that still serves most baskets, and products that belong together.

* ``core_range`` drops, again and again, the product that the fewest baskets still
  served hold.  A round looks at the next candidates together: baskets are counted by
  which of the candidates they hold, so the drops among them can be replayed exactly
  without the baskets, and only these counts leave the cluster.
* ``product_communities`` groups products by shared baskets so that the grouping's
  modularity can't be raised by moving a product or merging two groups.  Spark counts
  the shared baskets; what is grouped is a graph with one node per product and at most
  one weight per pair of products, however many baskets there are.
"""

from __future__ import annotations

import heapq
import logging
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .baskets import BASKET, basket_items
from .context import Sales

#: Groups of baskets that a round may count together; at least ``FEWEST`` candidates are looked at.
ROUND_BASKETS = 200_000
FEWEST = 8
#: Gains in modularity below this are taken for none.
NO_GAIN = 1e-8

log = logging.getLogger(__name__)


def _next_candidates(counts: dict[int, int], round_baskets: int) -> list[int]:
    """The products that the fewest baskets hold, as many as a round can replay.

    Baskets are counted by the products they share with a candidate, so however many
    hold it, they give about one count per product.
    """
    chosen, held = [], 0
    for count, product in heapq.nsmallest(len(counts), ((n, -p) for p, n in counts.items())):
        held += min(count, len(counts))
        if len(chosen) >= FEWEST and held > round_baskets:
            break
        chosen.append(-product)
    return chosen


def _replay(candidates: list[int], counts: dict[int, int], groups: dict[tuple, dict[int, int]], sizes: dict[tuple, int],
            served: int, least: float) -> tuple[list[tuple[int, int]], bool]:
    """Drops (product, baskets still served) until another product's turn comes, and whether the job is done.

    ``groups`` has, for the baskets that hold the same candidates, how many hold each product.
    """
    holding = defaultdict(list)
    for held in groups:
        for product in held:
            holding[product].append(held)
    gone: set[tuple] = set()
    drops, allowed = [], set(candidates)
    queue = [(n, -p) for p, n in counts.items()]
    heapq.heapify(queue)
    while queue:
        count, product = heapq.heappop(queue)
        product = -product
        if counts.get(product) != count:
            continue  # outdated
        if product not in allowed:
            return drops, False
        lost = [held for held in holding[product] if held not in gone]
        if served - count < least:
            return drops, True
        served -= sum(sizes[held] for held in lost)
        gone.update(lost)
        del counts[product]
        fewer: Counter[int] = Counter()
        for held in lost:
            fewer.update(groups[held])
        for other in fewer.keys() & counts.keys():
            counts[other] -= fewer[other]
            heapq.heappush(queue, (counts[other], -other))
        drops.append((product, served))
    return drops, True


def _among(products: list[int]) -> Column:
    """Those of a basket's items that are in the list, which Spark keeps as one hash set."""
    listed = ", ".join(f"{p}L" for p in products) or "null"
    return F.expr(f"filter(items, p -> p in ({listed}))")


def core_range(s: Sales, share: float = 0.8, round_baskets: int = ROUND_BASKETS) -> DataFrame:
    """Every product sold with its place among the dropped ones and the baskets served after that; null if it stays."""
    baskets = basket_items(s).groupBy(*BASKET).agg(F.array_sort(F.collect_list("product_id")).alias("items"))  # a basket's lines
    baskets = reliable_checkpoint(baskets.groupBy("items").agg(F.count("*").alias("n")))
    total = served = baskets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    held = baskets.select(F.explode("items").alias("product_id"), "n").groupBy("product_id").agg(F.sum("n").alias("n"))
    counts = {r.product_id: r.n for r in held.collect()}  # one row per product of the catalog
    products, drops, done = sorted(counts), [], False
    while counts and not done:
        candidates = _next_candidates(counts, round_baskets)
        touched = baskets.where(F.size(_among([p for p, _ in drops])) == 0) \
            .withColumn("held", _among(candidates)).where(F.size("held") > 0)
        groups: dict[tuple, dict[int, int]] = defaultdict(dict)
        sizes: dict[tuple, int] = {}
        for r in touched.select("held", "n", F.explode(F.concat("items", F.array(F.lit(None).cast("bigint")))).alias("product_id")) \
                .groupBy("held", "product_id").agg(F.sum("n").alias("n")).collect():
            if r.product_id is None:
                sizes[tuple(r.held)] = r.n
            else:
                groups[tuple(r.held)][r.product_id] = r.n
        new, done = _replay(candidates, counts, groups, sizes, served, share * total)
        drops += new
        served = drops[-1][1] if drops else served
    order = {p: (i, n) for i, (p, n) in enumerate(drops, 1)}
    return s.spark.createDataFrame([(p, *order.get(p, (None, None))) for p in products],
                                   "product_id bigint, drop_order int, served bigint")


class BasketGraph:
    """Products linked by their number of shared baskets, and a grouping of them that is improved in place."""

    def __init__(self, n: int, a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> None:
        order = np.argsort(np.concatenate([a, b]), kind="stable")
        self.source, self.target = np.concatenate([a, b])[order], np.concatenate([b, a])[order]
        self.weight = np.concatenate([weight, weight])[order].astype(float)
        self.starts = np.searchsorted(self.source, np.arange(n + 1))
        self.degree = np.bincount(self.source, self.weight, n)
        self.total = self.weight.sum() / 2
        self.group = np.arange(n)

    def quality(self) -> float:
        """Modularity of the grouping."""
        if not self.total:
            return 0.0
        inside = self.weight[self.group[self.source] == self.group[self.target]].sum() / 2
        return inside / self.total - ((np.bincount(self.group, self.degree) / (2 * self.total)) ** 2).sum()

    def move_products(self) -> bool:
        """Move single products, in their order, to the group where they add most, until none gains; a group of its own counts too."""
        n, moved, settled = len(self.group), False, False
        degrees, members = np.bincount(self.group, self.degree, n), np.bincount(self.group, minlength=n)
        while not settled:
            settled = True
            for v in np.flatnonzero(self.degree):
                near = slice(self.starts[v], self.starts[v + 1])
                own = self.group[v]
                degrees[own] -= self.degree[v]
                members[own] -= 1
                shared = np.bincount(self.group[self.target[near]], self.weight[near], n)
                value = shared / self.total - self.degree[v] * degrees / (2 * self.total**2)
                best = int(np.argmax(value))
                if value[best] <= 0:
                    best = int(np.argmin(members))  # an empty group
                if value[best] - value[own] > NO_GAIN:
                    self.group[v], settled, moved = best, False, True
                degrees[self.group[v]] += self.degree[v]
                members[self.group[v]] += 1
        return moved

    def merge_groups(self) -> bool:
        """Merge the two groups that gain most, until none do."""
        _, self.group = np.unique(self.group, return_inverse=True)
        n = self.group.max() + 1
        shared = np.bincount(self.group[self.source] * n + self.group[self.target], self.weight, n * n).reshape(n, n)
        degrees, merged = np.bincount(self.group, self.degree), False
        while True:
            gain = shared / self.total - np.outer(degrees, degrees) / (2 * self.total**2)
            np.fill_diagonal(gain, -1)
            a, b = sorted(divmod(int(np.argmax(gain)), n))
            if gain[a, b] <= NO_GAIN:
                return merged
            self.group[self.group == b] = a
            shared[a] += shared[b]
            shared[:, a] += shared[:, b]
            shared[b] = shared[:, b] = 0
            degrees[a], degrees[b], merged = degrees[a] + degrees[b], 0, True

    def split_groups(self) -> bool:
        """Part groups whose products are not linked to each other by shared baskets inside the group."""
        inside = self.group[self.source] == self.group[self.target]
        a, b = self.source[inside], self.target[inside]
        linked = np.arange(len(self.group))
        while True:
            least = linked.copy()
            np.minimum.at(least, a, linked[b])
            if (least == linked).all():
                break
            linked = least
        parts = len(np.unique(linked)) > len(np.unique(self.group))
        self.group = linked
        return parts


def communities(n: int, a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The smallest member of each node's group, and the grouping's modularity."""
    graph = BasketGraph(n, a, b, weight)
    while graph.total and (graph.move_products() | graph.merge_groups() | graph.split_groups()):
        pass
    least = np.full(n, n)
    np.minimum.at(least, graph.group, np.arange(n))
    return least[graph.group], graph.quality()


def product_communities(s: Sales) -> DataFrame:
    """Each product sold with the smallest product of its group; the grouping's modularity is logged."""
    items = reliable_checkpoint(basket_items(s))
    products = np.array(sorted(r.product_id for r in items.select("product_id").distinct().collect()), np.int64)
    other = items.withColumnRenamed("product_id", "other_id")
    pairs = items.join(other, BASKET).where("product_id < other_id").groupBy("product_id", "other_id").count().toArrow()
    a, b, weight = (pairs[name].to_numpy() for name in ("product_id", "other_id", "count"))
    order = np.lexsort((b, a))
    group, quality = communities(len(products), *(np.searchsorted(products, x[order]) for x in (a, b)), weight[order])
    log.warning("product communities: %d groups, modularity %.6f", len(set(group.tolist())), quality)
    found = [(int(p), int(products[g])) for p, g in zip(products, group)]
    return s.spark.createDataFrame(found, "product_id bigint, community bigint")
