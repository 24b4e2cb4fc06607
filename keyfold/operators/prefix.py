"""Running maxima and sums per key that stay parallel when one key is very hot.

A window ``partitionBy(key).orderBy(t)`` puts every row of a key in one task.
When a single key holds a large share of all rows (a shuttle booking, one
topic partition) that task holds the whole share.  :func:`prefix_max` cuts
each key's order range into buckets and runs in three steps:

1. partial aggregate: the maximum of each ``(key, bucket)``;
2. a window over those per-bucket maxima (at most one row per bucket) gives
   every bucket the maximum of all earlier buckets, its carry;
3. the carry joins its bucket as one extra leading row, and a window
   ``partitionBy(key, bucket)`` finishes the running maximum.

Every task then holds at most one bucket of one key, and the result equals
the plain per-key window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order value of the carry row: below every real row, with room for a "-1" frame bound.
LONG_MIN = -(2**63) + 2

_CARRY = "_carry_row"
_BUCKET = "_bucket"


def prefix_max(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    out: str,
    *,
    bucket_width: int,
    peers: bool = True,
    tiebreak: list[str] | None = None,
    drop_repeats: list[str] | None = None,
    targets: Column | None = None,
    how: str = "max",
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the same ``keys`` that come before.

    ``order`` is a long column.  With ``peers`` the frame holds rows whose
    ``order`` is at most the row's own (a RANGE frame); without it, rows whose
    ``order`` is strictly lower.  With ``tiebreak`` columns the frame is a ROWS
    frame over ``(order, *tiebreak)`` instead, which lets ``drop_repeats``
    remove a row equal to its predecessor in those columns (records landed
    twice).  ``value`` may be null (ignored) and of any orderable type, such as
    a struct compared field by field.  ``bucket_width`` is the bucket size in
    ``order`` units; ``targets`` optionally marks the rows whose result is
    needed, so that buckets without such rows get no carry row.  ``how="sum"``
    computes a running sum instead of a running maximum.
    """
    agg = {"max": F.max, "sum": F.sum}[how]
    tiebreak = tiebreak or []
    bucketed = df.withColumn(_BUCKET, F.floor(F.col(order) / F.lit(bucket_width)).cast("long"))

    marks = [agg(value).alias("_bucket_max")]
    if targets is not None:
        marks.append(F.max(targets.cast("int")).alias("_has_target"))
    per_bucket = bucketed.groupBy(*keys, _BUCKET).agg(*marks)
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, _BUCKET, agg("_bucket_max").over(earlier).alias(value), *(["_has_target"] if targets is not None else []))
    carry = carry.where(F.col(value).isNotNull())
    if targets is not None:
        carry = carry.where(F.col("_has_target") == 1).drop("_has_target")
    carry = carry.withColumn(order, F.lit(LONG_MIN)).withColumn(_CARRY, F.lit(True))

    rows = bucketed.withColumn(_CARRY, F.lit(False))
    merged = rows.unionByName(carry, allowMissingColumns=True)

    part = [*keys, _BUCKET]
    if tiebreak:
        spec = Window.partitionBy(*part).orderBy(order, *tiebreak)
        frame = spec.rowsBetween(Window.unboundedPreceding, 0 if peers else -1)
    else:
        spec = Window.partitionBy(*part).orderBy(order)
        frame = spec.rangeBetween(Window.unboundedPreceding, 0 if peers else -1)
    result = merged.withColumn(out, agg(value).over(frame))
    if drop_repeats:
        same = None
        for c in drop_repeats:
            eq = F.lag(c).over(spec).eqNullSafe(F.col(c))
            same = eq if same is None else same & eq
        result = result.withColumn("_repeat", F.coalesce(same, F.lit(False)))
        result = result.where(~F.col(_CARRY) & ~F.col("_repeat")).drop("_repeat")
    else:
        result = result.where(~F.col(_CARRY))
    return result.drop(_CARRY, _BUCKET)
