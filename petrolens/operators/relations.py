"""Joins along the field hierarchy: area <- province <- field -> company,
and field <- yearly status.

Join strategy is left to Catalyst and adaptive execution, which broadcast a
side only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parent_join(child: DataFrame, parent: DataFrame, fk: str, pk: str = "id", columns=None) -> DataFrame:
    """Each child row with the listed parent columns (null without a parent).

    ``columns`` maps parent column -> output name.
    """
    columns = columns or {}
    p = parent.select(F.col(pk).alias("_pk"), *[F.col(c).alias(n) for c, n in columns.items()])
    return child.join(p, child[fk] == p["_pk"], "left").drop("_pk")


def nest_children(parents: DataFrame, children: DataFrame, fk: str, fields, pk: str = "id",
                  order_by: str = "id", out: str = "children") -> DataFrame:
    """Each parent with the array of its children's ``fields``, ordered by ``order_by``.

    Children are grouped by their foreign key (map-side partial collection),
    joined back to every parent, and a parent without children gets an empty
    array rather than null.
    """
    fields = list(fields)
    ordered = [order_by] + [f for f in fields if f != order_by]
    grouped = children.groupBy(F.col(fk).alias("_fk")).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(f) for f in ordered]))).alias("_kids"))
    joined = parents.join(grouped, parents[pk] == grouped["_fk"], "left")
    kids = F.transform(F.col("_kids"), lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    with_kids = joined.withColumn(out, kids).drop("_fk", "_kids")
    empty = F.array().cast(with_kids.schema[out].dataType)
    return with_kids.withColumn(out, F.coalesce(F.col(out), empty))
