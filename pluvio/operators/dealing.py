"""How many tasks a grouping is dealt over.

Spark chooses the number by the compressed size of the rows, and gauge tables are compressed to a few
bytes a row.  A task that sorts or groups single rows would then hold ever more of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def deal(rows: DataFrame, source: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys``, so that a task gets about those of half a million rows of ``source``.

    ``source`` is the table that ``rows`` come from, which is quick to count.  Small tables are left
    as they are.
    """
    n = source.count()
    if n <= ROWS_PER_TASK // 2:
        return rows
    return rows.repartition(max(n // ROWS_PER_TASK + 1, rows.sparkSession.sparkContext.defaultParallelism), *keys)
