"""Numbers and running values over a total order, without one task that sees all rows.

Rows are dealt to tasks by range of the order, so each task holds one stretch of it.  A small table with one row per
stretch then tells every task what came before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigeo.sources.tables import written

STRETCH = "__stretch"


def _stretches(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """The rows with the number of their stretch, written once: dealing them again could cut elsewhere."""
    return written(rows.repartitionByRange(*order).withColumn(STRETCH, F.spark_partition_id()), "ordered-rows")


def number_rows(rows: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number all rows from 1 in the given order, which must leave no ties."""
    held = _stretches(rows, order)
    earlier = Window.orderBy(STRETCH).rowsBetween(Window.unboundedPreceding, -1)
    before = held.groupBy(STRETCH).agg(F.count(F.lit(1)).alias("__n")).select(
        STRETCH, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy(STRETCH).orderBy(*order))
    return held.withColumn(name, within).join(before, STRETCH).withColumn(
        name, (F.col(name) + F.col("__before")).cast("long")).drop(STRETCH, "__before")


def accumulate(rows: DataFrame, keys: Sequence[str], order: str, value: str, name: str, how: str = "sum",
               inclusive: bool = True) -> DataFrame:
    """Add the ``sum`` or ``max`` of ``value`` over the rows with equal keys up to each row's place in the order.

    Rows at the same place count too, unless ``inclusive`` is false; ``order`` is a whole number then.
    Keys are not null.  A row that nothing precedes gets null.
    """
    total = {"sum": F.sum, "max": F.max}[how]
    held = _stretches(rows, [*keys, order])
    earlier = Window.partitionBy(*keys).orderBy(STRETCH).rowsBetween(Window.unboundedPreceding, -1)
    before = held.groupBy(*keys, STRETCH).agg(total(value).alias("__all")).select(
        *keys, STRETCH, total("__all").over(earlier).alias("__before"))
    within = Window.partitionBy(*keys, STRETCH).orderBy(order).rangeBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    both = F.greatest(name, "__before") if how == "max" else F.coalesce(F.col(name) + F.col("__before"), name, "__before")
    return held.withColumn(name, total(value).over(within)).join(before, [*keys, STRETCH]).withColumn(name, both).drop(
        STRETCH, "__before")
