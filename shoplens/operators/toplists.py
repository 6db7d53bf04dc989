"""The highest sums of linked counts per basket, added up in place instead of as one row per basket and link."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.shipping import ship_by_value

ship_by_value(__name__)

#: Groups of baskets, and links that one task holds at a time (8 bytes each).
BASKET_GROUPS, LINKS_HELD = 32, 1 << 23


def highest_sums(baskets: DataFrame, links: DataFrame, n: int) -> DataFrame:
    """``user_id, other, score``: for each basket at least the ``n`` numbers outside it with the highest positive sums.

    ``baskets`` has rows of ``user_id, item`` and ``links`` rows of ``item, other, count``, each once; items are numbers
    below 2^31, and lower ones win ties. A basket is looked at once for each block of ``other``, of which there are as many as keep
    a block's links small, and a block's links of an item go only to the groups of baskets that hold it.
    """
    blocks = -(-links.count() // LINKS_HELD) or 1
    group = F.pmod(F.xxhash64("user_id"), F.lit(BASKET_GROUPS)).alias("group")
    packed = links.groupBy("item", (F.col("other") % blocks).cast("int").alias("block")).agg(
        F.collect_list(F.shiftleft(F.col("other").cast("long"), 32) + F.col("count")).alias("links")
    )
    wanted = packed.join(baskets.select("item", group).distinct(), "item")
    whole = baskets.groupBy("user_id").agg(F.collect_list(F.col("item").cast("long")).alias("items"))
    whole = whole.select("user_id", "items", group, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def run(held: pa.Table, users: pa.Table) -> pa.Table:
        found = _sums(held, users, blocks, n)
        return pa.table({"user_id": users["user_id"].combine_chunks().take(pa.array(found[0])), "other": found[1], "score": found[2]})

    return wanted.groupBy("group", "block").cogroup(whole.groupBy("group", "block")).applyInArrow(run, "user_id string, other long, score long")


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and where each list starts and ends."""
    sizes = np.concatenate([[0], *[chunk.value_lengths().to_numpy() for chunk in column.chunks]])
    values = [chunk.flatten().to_numpy() for chunk in column.chunks]
    return np.concatenate([np.zeros(0, np.int64), *values]), np.cumsum(sizes)


def _sums(held: pa.Table, users: pa.Table, blocks: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``users``, number and sum of each basket's best in this block."""
    rows, others, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if held.num_rows and users.num_rows:
        block = held["block"][0].as_py()
        links, link_at = _lists(held["links"])
        place, count = (links >> 32) // blocks, links & 0xFFFFFFFF
        item = held["item"].to_numpy()
        order = np.argsort(item)
        item = item[order]
        items, item_at = _lists(users["items"])
        total = np.zeros(place.max() + 1, np.int64)
        for row in range(users.num_rows):
            own = items[item_at[row] : item_at[row + 1]]
            at = np.minimum(np.searchsorted(item, own), len(item) - 1)
            lists = order[at[item[at] == own]]
            if not len(lists):
                continue
            spans = [slice(link_at[i], link_at[i + 1]) for i in lists]
            for span in spans:
                total[place[span]] += count[span]
            touched = np.concatenate([place[span] for span in spans])
            own = own[own % blocks == block] // blocks
            total[own[own < len(total)]] = 0
            score = total[touched]
            total[touched] = 0
            # A number is touched once by each list at most, so these hold n different ones.
            most = n * len(spans)
            least = max(np.partition(score, -most)[-most], 1) if len(score) > most else 1
            best, first = np.unique(touched[score >= least], return_index=True)
            score = score[score >= least][first]
            top = np.argsort(-score, kind="stable")[:n]
            rows.append(np.full(len(top), row))
            others.append(best[top] * blocks + block)
            scores.append(score[top])
    return np.concatenate(rows), np.concatenate(others), np.concatenate(scores)
