"""Run Spark SQL queries over DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.columns import quote_identifiers
from quayside.operators.columns import align_columns, drop_columns
from quayside.operators.skew import PIECE_ROWS, get_task_count

# Equivalent to `landed_rows EXCEPT ALL stored_rows`, without building all copies of a row in one
# task's memory. Only the few heavily duplicated rows are split into chunks and repartitioned.
SURPLUS_QUERY = """
WITH surplus AS (
    SELECT {columns}, sum(_weight) AS _copies
    FROM (SELECT *, 1 AS _weight FROM landed_rows UNION ALL SELECT *, -1 FROM stored_rows)
    GROUP BY ALL
),
pieces AS (
    SELECT * FROM surplus WHERE _copies BETWEEN 1 AND {piece_rows}
    UNION ALL
    SELECT /*+ REPARTITION({tasks}) */ {columns}, least(_copies - _start, {piece_rows})
    FROM (SELECT * FROM surplus WHERE _copies > {piece_rows})
    LATERAL VIEW explode(sequence(0L, _copies - 1, {piece_rows}L)) AS _start
)
SELECT {columns} FROM pieces LATERAL VIEW explode(array_repeat(true, int(_copies))) AS _copy
"""


def sql_over_views(spark: SparkSession, query: str, /, **views: DataFrame) -> DataFrame:
    """Create or replace a temp view for each named DataFrame, then run the query."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def except_all_sql(
    spark: SparkSession,
    incoming: DataFrame,
    existing: DataFrame,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Compute ``except_all`` in SQL. The views ``landed_rows`` and ``stored_rows`` stay registered."""
    incoming = drop_columns(incoming, *ignore)
    existing = align_columns(drop_columns(existing, *ignore), incoming.schema)
    query = SURPLUS_QUERY.format(
        columns=", ".join(quote_identifiers(incoming.columns)),
        tasks=get_task_count(spark),
        piece_rows=PIECE_ROWS,
    )
    return sql_over_views(spark, query, landed_rows=incoming, stored_rows=existing)
