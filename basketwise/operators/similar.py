"""Groups of similar customers: comparable halves for campaigns, and averages that hide single customers.

Customers are alike if their recency, frequency and monetary value are. Each
segment is cut in two again and again, where that leaves the parts most alike in
themselves, down to groups of the wanted size. Segments too large for one task are first cut into
cells by distributed sorts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwise.config import checkpoint
from basketwise.operators.ranking import with_global_position

#: Customers that one task may split, and cells that a larger one is cut into at a time.
CELL_ROWS = 100_000
SLICES = 4
#: Draws of campaign groups, of which the best balanced is taken.
DRAWS = 32

_CELL = ("customer_segment", "_cell")


def _with_figures(customers: DataFrame, *by: str) -> DataFrame:
    """Add ``_figures``: the logarithms of the three metrics over their deviations among rows equal in ``by``.

    Customers without a dated purchase stand a little apart from those who bought last.
    """
    logs = [F.coalesce(F.log("recency_days"), F.lit(-1.0)), F.log("frequency"), F.log("monetary")]
    # Rounded, because the sums behind a deviation depend on the order of rows.
    spread = F.array(*(F.greatest(F.round(F.stddev_pop(x), 3), F.lit(0.001)) for x in logs))
    spreads = customers.groupBy(*by).agg(spread.alias("_spread"))
    joined = customers.join(spreads, list(by)) if by else customers.crossJoin(F.broadcast(spreads))
    return joined.withColumn("_figures", F.zip_with(F.array(*logs), "_spread", lambda x, s: x / s)).drop("_spread")


def _in_cells(customers: DataFrame, least: int) -> DataFrame:
    """Add ``_cell``, which numbers parts of a segment with at most ``CELL_ROWS`` similar customers.

    All but one of a segment's cells hold a multiple of ``least`` customers.
    """
    rows = checkpoint(customers.withColumn("_cell", F.lit(0).cast("bigint")))
    columns = [c for c in rows.columns if c != "_cell"]
    while True:
        widths = F.array(*(F.max(F.col("_figures")[i]) - F.min(F.col("_figures")[i]) for i in range(3)))
        widest = F.array_position(widths, F.array_max(widths)).cast("int")
        sizes = checkpoint(rows.groupBy(*_CELL).agg(F.count("*").alias("_size"), widest.alias("_widest")))
        if sizes.filter(F.col("_size") > CELL_ROWS).isEmpty():
            return rows
        sized = rows.join(sizes, list(_CELL)).withColumn("_value", F.element_at("_figures", F.col("_widest")))
        placed = with_global_position(sized, [F.col(c).asc() for c in (*_CELL, "_value", "customer_id")], "_at")
        starts = placed.groupBy(*_CELL).agg(F.min("_at").alias("_start"))
        slices = F.least(F.lit(SLICES), F.ceil(F.col("_size") / CELL_ROWS))
        length = F.floor(F.col("_size") / slices / least) * least
        own = F.least(F.floor((F.col("_at") - F.col("_start")) / length), slices - 1)
        cell = F.col("_cell") * SLICES + F.when(F.col("_size") > CELL_ROWS, own).otherwise(0)
        rows = checkpoint(placed.join(starts, list(_CELL)).select(*columns, cell.cast("bigint").alias("_cell")))


def _best_cut(figures: np.ndarray, least: int) -> tuple[np.ndarray, int]:
    """An order of the rows, and how many of them to cut off so that both parts are most alike in themselves.

    Neither part gets less than an eighth of the rows, which bounds the number of cuts.
    """
    groups = len(figures) // least
    edge = max(1, groups // 8)
    size = np.arange(edge, groups - edge + 1)[:, None] * least
    best = None
    for figure in figures.T:
        order = np.argsort(figure, kind="stable")
        sums = np.cumsum(figures[order], axis=0)
        first = sums[size[:, 0] - 1]
        # The squared distances from the parts' means are least where this is greatest.
        apart = (first**2 / size + (sums[-1] - first) ** 2 / (len(figures) - size)).sum(axis=1)
        if best is None or apart.max() > best[0]:
            best = apart.max(), order, int(size[apart.argmax(), 0])
    return best[1:]


def _divided(figures: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """Row numbers of groups of ``least`` similar rows; the last also has those left over."""
    figures = figures - figures.mean(axis=0)
    parts = [np.arange(len(figures))]
    while parts:
        rows = parts.pop()
        if len(rows) < 2 * least:
            yield rows
            continue
        order, cut = _best_cut(figures[rows], least)
        parts += [rows[order[cut:]], rows[order[:cut]]]


def similar_groups(customers: DataFrame, least: int) -> DataFrame:
    """(customer_id, customer_segment, group_id) with ``least`` to 2 * ``least`` - 1 similar customers in each group.

    ``customers`` has ``_figures`` to compare. A segment with fewer customers is
    one group. The same customers always give the same groups.
    """

    def split(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("customer_id", ignore_index=True)
        group = np.empty(len(cell), np.int64)
        for number, rows in enumerate(_divided(np.stack(cell["_figures"]), least)):
            group[rows] = number
        return cell[["customer_id", "customer_segment"]].assign(group_id=cell["_cell"] * CELL_ROWS + group)

    cells = _in_cells(customers.select("customer_id", "customer_segment", "_figures"), least)
    return cells.groupBy(*_CELL).applyInPandas(split, "customer_id string, customer_segment string, group_id bigint")


def campaign_groups(customers: DataFrame) -> DataFrame:
    """(customer_id, customer_segment, campaign_group): each segment in two comparable halves.

    Of two similar customers, chance sends one to 'campaign' and the other to
    'control'. Chance is a hash of their ids, so a repeated run agrees. Of
    several such draws each segment takes the one whose halves differ least.
    """
    figures = checkpoint(_with_figures(customers, "customer_segment"))
    pair = Window.partitionBy("customer_segment", "group_id")
    chance = F.xxhash64("customer_id")
    pairs = checkpoint(
        similar_groups(figures, 2)
        .withColumn("_place", F.row_number().over(pair.orderBy(chance, "customer_id")))
        .withColumn("_chance", F.min(chance).over(pair))
        .join(figures.select("customer_id", "_figures"), "customer_id")
    )

    def in_campaign(draw: Column) -> Column:
        return (F.col("_place") + F.pmod(F.xxhash64("_chance", draw), F.lit(2))) % 2 == 0

    draws = pairs.select("*", F.explode(F.sequence(F.lit(1), F.lit(DRAWS))).alias("_draw"))
    chosen = in_campaign(F.col("_draw"))
    apart = [F.abs(F.avg(F.when(chosen, F.col("_figures")[i])) - F.avg(F.when(~chosen, F.col("_figures")[i]))) for i in range(3)]
    balance = draws.groupBy("customer_segment", "_draw").agg(F.coalesce(F.round(F.greatest(*apart), 9), F.lit(0.0)).alias("_apart"))
    best = balance.groupBy("customer_segment").agg(F.min(F.struct("_apart", "_draw"))["_draw"].alias("_draw"))
    group = F.when(in_campaign(F.col("_draw")), "campaign").otherwise("control")
    return pairs.join(best, "customer_segment").select("customer_id", "customer_segment", group.alias("campaign_group"))


def anonymous_customer_groups(customers: DataFrame, least: int = 10) -> DataFrame:
    """Each customer with the averages of ``least`` or more similar customers of the same segment.

    Customers without a dated purchase and segments with fewer than ``least``
    others are left out. This table names customers; publish ``published_groups``.
    """
    dated = checkpoint(customers.filter(F.col("recency_days").isNotNull()))
    groups = similar_groups(_with_figures(dated), least)
    group = Window.partitionBy("customer_segment", "group_id")
    return (
        groups.join(dated.drop("customer_segment"), "customer_id")
        .select(
            "customer_id",
            "customer_segment",
            "group_id",
            F.count("*").over(group).alias("group_customers"),
            *(F.avg(c).over(group).alias(f"mean_{c}") for c in ("recency_days", "frequency", "monetary")),
        )
        .filter(F.col("group_customers") >= least)
    )


def published_groups(groups: DataFrame) -> DataFrame:
    """One row for each group of ``anonymous_customer_groups``, without customers."""
    return groups.drop("customer_id").dropDuplicates(["customer_segment", "group_id"])
