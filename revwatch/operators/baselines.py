"""Other baselines than the plain mean of earlier amounts: their median, and a mean that forgets.

Both number an account's amounts with the skew-safe running history first. These
numbers cut its history into parts that any task can summarize alone, and a short
scan over an account's parts joins them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revwatch.functions.rules import FACTOR, MIN_HISTORY, flag_text, is_spike, usable_amount
from revwatch.operators.history import encoded_keys, running_history
from revwatch.session import checkpoint_root

#: Up to so many earlier amounts every row gets the median of exactly its own; beyond, the median is renewed each
#: time the history has grown by this factor.
RENEWED_ALWAYS, GROWTH = 200, 1.005
#: Size of the quantile sketches. Their rank error stays far below one percent.
SKETCH_SIZE = 1000
#: Weight of an amount relative to the next later one, and amounts in one part of a history.
DECAY, PART = 0.98, 1024


def _judged(rows: DataFrame, baseline: str, amount_col: str, min_history: int, factor: float) -> DataFrame:
    return rows.withColumn("is_anomaly", flag_text(is_spike(F.col(amount_col), F.col("prior_count"), F.col(baseline), min_history, factor)))


def _stage(earlier: Column) -> Column:
    """Rows whose numbers of earlier amounts share a stage get the same median."""
    grown = F.floor(F.log(earlier / RENEWED_ALWAYS) / math.log(GROWTH))
    return F.when(earlier <= RENEWED_ALWAYS, earlier).otherwise(RENEWED_ALWAYS + grown).cast("long")


def score_by_median(transactions: DataFrame, order_by: Sequence[str], blocks: Sequence[Column], key: str = "account_id",
                    amount_col: str = "amount", min_history: int = MIN_HISTORY, factor: float = FACTOR) -> DataFrame:
    """Add ``prior_count``, ``running_median_before`` and ``is_anomaly`` to every row.

    The median is approximate: a little over half of the earlier amounts at
    most are smaller, and as many greater. An account's history is summed up in
    mergeable quantile sketches, one for each stage of its growth. Stages grow with
    the history, so even the largest account has only a few thousand.
    """
    checkpoint_root(transactions.sparkSession)
    amount = F.col(amount_col)
    numbered = running_history(transactions, [key], order_by, blocks, amount_col).drop("prior_sum")
    keys = encoded_keys(transactions, [key], "_k")
    group = [*[name for name, _ in keys], "_stage"]
    rows = numbered.withColumns({name: c for name, c in keys} | {"_stage": _stage(F.col("prior_count"))}).checkpoint()
    sketches = rows.where(usable_amount(amount)).groupBy(*group).agg(F.kll_sketch_agg_double(amount, SKETCH_SIZE).alias("_sketch"))
    # A history that only unusable amounts follow ends with a stage that has no sketch of its own.
    stages = rows.select(*group).distinct().join(sketches, group, "left")
    earlier = Window.partitionBy(*group[:-1]).orderBy("_stage").rowsBetween(Window.unboundedPreceding, -1)
    merged = stages.select(*group, F.kll_merge_agg_double("_sketch", SKETCH_SIZE).over(earlier).alias("_merged"))
    medians = merged.select(*group, F.when(F.col("_stage") > 0, F.kll_sketch_get_quantile_double("_merged", F.lit(0.5))).alias("_median"))
    found = rows.join(medians, group).withColumn("running_median_before", F.when(F.col("prior_count") > 0, F.col("_median")).otherwise(amount))
    return _judged(found.drop(*group, "_median"), "running_median_before", amount_col, min_history, factor)


def score_by_decayed_mean(transactions: DataFrame, order_by: Sequence[str], blocks: Sequence[Column], key: str = "account_id",
                          amount_col: str = "amount", decay: float = DECAY, min_history: int = MIN_HISTORY,
                          factor: float = FACTOR) -> DataFrame:
    """Add ``prior_count``, ``decayed_mean_before`` and ``is_anomaly`` to every row.

    The latest earlier amount weighs 1, and each one before it ``decay`` times as
    much as the next. A history is cut into parts of ``PART`` amounts. What a
    part leaves behind is its own weighted sum plus the scaled sum of the parts
    before; those so far back that their weight is zero in floating point are
    not looked up.
    """
    if not 0.5 < decay < 1:
        raise ValueError("decay must lie between 0.5 and 1")
    amount, ok = F.col(amount_col), usable_amount(F.col(amount_col))
    size = min(PART, int(-700 / math.log(decay) / 2))
    reach = math.ceil(-1080 * math.log(2) / math.log(decay) / size)
    numbered = running_history(transactions, [key], order_by, blocks, amount_col).drop("prior_sum")
    keys = encoded_keys(transactions, [key], "_k")
    group = [*[name for name, _ in keys], "_part"]
    place = F.pmod("prior_count", F.lit(size))
    rows = numbered.withColumns(
        {name: c for name, c in keys} | {
            "_part": F.floor(F.col("prior_count") / size), "_place": place,
            "_term": F.when(ok, amount * F.pow(F.lit(decay), -place))})
    before = Window.partitionBy(*group).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_within", F.coalesce(F.sum("_term").over(before), F.lit(0.0)))
    sums = rows.groupBy(*group).agg((F.coalesce(F.sum("_term"), F.lit(0.0)) * decay ** (size - 1)).alias("_sum"))
    past = F.collect_list("_sum").over(Window.partitionBy(*group[:-1]).orderBy("_part").rowsBetween(-reach, -1))
    carried = sums.select(*group, F.aggregate(past, F.lit(0.0), lambda total, part: total * decay ** size + part).alias("_carried"))
    total = F.col("_within") * F.pow(F.lit(decay), F.col("_place") - 1) + F.col("_carried") * F.pow(F.lit(decay), "_place")
    weights = (1 - F.pow(F.lit(decay), "prior_count")) / (1 - decay)
    found = within.join(carried, group).withColumn("decayed_mean_before", F.when(F.col("prior_count") > 0, total / weights).otherwise(amount))
    return _judged(found.drop(*group, "_place", "_term", "_within", "_carried"), "decayed_mean_before", amount_col, min_history, factor)


def threshold_study(transactions: DataFrame, order_by: Sequence[str], blocks: Sequence[Column], factors: Sequence[float],
                    histories: Sequence[int], key: str = "account_id", amount_col: str = "amount") -> DataFrame:
    """What the spike rule would flag under each ``factor`` and ``min_history``: ``alerts``, ``refund_alerts`` and ``accounts``.

    One pass serves all of them: every task counts by account first.
    """
    scored = running_history(transactions, [key], order_by, blocks, amount_col)
    amount, mean = F.col(amount_col), F.try_divide("prior_sum", F.col("prior_count").cast("double"))
    choices = [(float(f), int(h)) for f in factors for h in histories]
    flags = [is_spike(amount, F.col("prior_count"), mean, h, f) for f, h in choices]
    by_account = scored.groupBy(key).agg(*[
        c for k, flag in enumerate(flags) for c in (F.count_if(flag).alias(f"a{k}"), F.count_if(flag & (amount < 0)).alias(f"r{k}"))])
    totals = by_account.agg(*[
        F.struct(F.lit(f).alias("factor"), F.lit(h).alias("min_history"), F.coalesce(F.sum(f"a{k}"), F.lit(0)).alias("alerts"),
                 F.coalesce(F.sum(f"r{k}"), F.lit(0)).alias("refund_alerts"), F.count_if(F.col(f"a{k}") > 0).alias("accounts")).alias(f"c{k}")
        for k, (f, h) in enumerate(choices)])
    return totals.select(F.explode(F.array(*totals.columns)).alias("row")).select("row.*")
