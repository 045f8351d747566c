"""Merchant pipeline: 1-minute merchant windows, a trailing-hour baseline,
z-score, decline-storm, percentile-outlier and impossible-travel signals,
and their combination into one signal vector per merchant minute.

Every step is declared with DataFrame operators so that Catalyst prunes the
15-column landing table down to the few columns each signal reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.columns import (
    haversine_km,
    ntz_to_micros,
    ntz_to_seconds,
    safe_rate,
    window_start_ntz,
)
from paystream.session import stored

MERCHANT_KEYS = ["merchant_id", "window_start"]


# --- windows ---------------------------------------------------------------

def merchant_windows(payments: DataFrame, size_seconds: int = 60) -> DataFrame:
    """Per-merchant tumbling-window count, declines, decline rate and amount.

    Every row counts (the landing table has no key). ``declined_count``
    counts status exactly ``DECLINED``; ``total_amount`` sums amounts across
    currencies. The hot merchant is absorbed by the partial aggregate that
    runs before the shuffle.
    """
    return (
        payments.select(
            "merchant_id",
            window_start_ntz(F.col("event_ts"), size_seconds).alias("window_start"),
            (F.col("status") == F.lit("DECLINED")).alias("declined"),
            "amount",
        )
        .groupBy("merchant_id", "window_start")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if(F.col("declined")).alias("declined_count"),
            F.sum("amount").alias("total_amount"),
        )
        .withColumn("decline_rate", safe_rate(F.col("declined_count"), F.col("txn_count")))
        .select("merchant_id", "window_start", "txn_count", "declined_count", "decline_rate", "total_amount")
    )


# --- trailing baseline and z-scores ----------------------------------------

def _exact_mean_sd(s: Column, q: Column, k: int, scale: int) -> tuple[Column, Column]:
    """Mean and sample deviation over ``k`` slots from exact sums.

    ``s`` and ``q`` are the frame's sum and sum of squares in integer units
    (events, or cents for amounts); idle slots count as zero, so no
    gap-filling rows are needed. The variance numerator ``k*Q - S*S`` is
    computed in decimal(38,0) before the single division.
    """
    s = F.coalesce(s, F.lit(0)).cast("decimal(38,0)")
    q = F.coalesce(q, F.lit(0)).cast("decimal(38,0)")
    numerator = (F.lit(k).cast("decimal(38,0)") * q - s * s).cast("double")
    mean = s.cast("double") / F.lit(float(k * scale))
    sd = F.sqrt(F.greatest(numerator, F.lit(0.0)) / F.lit(float(k * (k - 1)))) / F.lit(float(scale))
    return mean, sd


def trailing_baseline(windows: DataFrame, lookback_minutes: int = 60, window_seconds: int = 60) -> DataFrame:
    """Mean and deviation of each merchant's previous ``lookback_minutes``
    windows of count and amount; NULL during the first hour of a merchant.

    The frame is a range over epoch seconds that stops one second before the
    current window, so the current and later minutes never enter it. It runs
    over merchant minutes, not raw payments: even the hottest merchant has at
    most 1,440 rows per day here.
    """
    k = lookback_minutes * 60 // window_seconds
    secs = ntz_to_seconds(F.col("window_start"))
    by_merchant = Window.partitionBy("merchant_id")
    frame = by_merchant.orderBy("_secs").rangeBetween(-lookback_minutes * 60, -1)
    cents = (F.col("total_amount") * F.lit(100)).cast("decimal(38,0)")
    cnt = F.col("txn_count").cast("decimal(38,0)")
    enriched = windows.withColumn("_secs", secs).select(
        "*",
        F.sum(cnt).over(frame).alias("_cs"),
        F.sum(cnt * cnt).over(frame).alias("_cq"),
        F.sum(cents).over(frame).alias("_as"),
        F.sum(cents * cents).over(frame).alias("_aq"),
        F.min("_secs").over(by_merchant).alias("_first"),
    )
    ready = F.col("_secs") >= F.col("_first") + F.lit(lookback_minutes * 60)
    count_mean, count_sd = _exact_mean_sd(F.col("_cs"), F.col("_cq"), k, 1)
    amount_mean, amount_sd = _exact_mean_sd(F.col("_as"), F.col("_aq"), k, 100)
    base = [c for c in windows.columns]
    return enriched.select(
        *base,
        F.when(ready, count_mean).alias("count_mean"),
        F.when(ready, count_sd).alias("count_sd"),
        F.when(ready, amount_mean).alias("amount_mean"),
        F.when(ready, amount_sd).alias("amount_sd"),
    )


def zscore_signals(baseline: DataFrame, threshold: float = 3.0, min_txn: int = 10) -> DataFrame:
    """z-scores of count and amount against the trailing baseline, with the
    deviation floored at one event or one currency unit, and the volume and
    value signals (``z >= threshold`` and at least ``min_txn`` payments)."""
    z_count = (F.col("txn_count") - F.col("count_mean")) / F.greatest(F.col("count_sd"), F.lit(1.0))
    z_amount = (F.col("total_amount").cast("double") - F.col("amount_mean")) / F.greatest(F.col("amount_sd"), F.lit(1.0))
    busy = F.col("txn_count") >= F.lit(min_txn)
    return (
        baseline.withColumn("z_count", z_count)
        .withColumn("z_amount", z_amount)
        .withColumn("volume_signal", F.coalesce((F.col("z_count") >= F.lit(threshold)) & busy, F.lit(False)))
        .withColumn("value_signal", F.coalesce((F.col("z_amount") >= F.lit(threshold)) & busy, F.lit(False)))
    )


def decline_signals(windows: DataFrame, min_rate: float = 0.25, min_events: int = 5) -> DataFrame:
    """Merchant minutes with a decline storm."""
    return windows.where((F.col("decline_rate") >= F.lit(min_rate)) & (F.col("txn_count") >= F.lit(min_events))).select(
        "merchant_id", "window_start", "txn_count", "declined_count", "decline_rate"
    )


# --- percentile thresholds and outliers --------------------------------------

# As many groups of payments, those with the most rows, are compared without a shuffle.
BUSIEST_GROUPS = 10_000


def _amount_range(amount: Column) -> Column:
    """The amount with all but its first three digits cut off: at most a few
    thousand ranges, in the order of the amounts."""
    cents = (amount * F.lit(100)).cast("bigint")
    unit = F.pow(F.lit(10.0), F.greatest(F.length(F.abs(cents).cast("string")) - 3, F.lit(0))).cast("bigint")
    return (cents - cents % unit).alias("_range")


def _busiest(groups: DataFrame, keys: list[str], rows: str) -> DataFrame:
    """The groups with the most rows, few enough to be broadcast at any size."""
    return F.broadcast(groups.orderBy(F.desc(rows), *keys).limit(BUSIEST_GROUPS))


def _exact_quantile(hist: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Exact, linearly interpolated percentile per group from a histogram of
    (keys..., amount, c) rows.

    The position ``percent/100 * (n-1)`` is kept as an integer numerator so
    the interpolation is exact in decimals. The two amounts around it are found
    by counting ranges of amounts first and then sorting only the ranges that
    hold them, so no task sorts all amounts of a group. The busiest groups' other
    amounts are left out where they are read.
    """
    hist = hist.withColumn("_range", _amount_range(F.col("amount")))
    by_range = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pos = F.lit(percent) * (F.col("_n") - 1)
    lo, hi = F.floor(pos / F.lit(100)), F.ceil(pos / F.lit(100))

    def holds(k: Column, count: str) -> Column:
        return (F.col("_cum") - F.col(count) <= k) & (k < F.col("_cum"))

    # both positions are in one range or in two that follow each other
    spans = stored(
        hist.groupBy(*keys, "_range").agg(F.sum("c").alias("_c"))
        .select("*", F.sum("_c").over(by_range).alias("_cum"), F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"))
        .where(holds(lo, "_c") | holds(hi, "_c"))
        .groupBy(*keys)
        .agg(
            F.first("_n").alias("_n"),
            F.min("_range").alias("_from"),
            F.max("_range").alias("_to"),
            F.min_by(F.col("_cum") - F.col("_c"), "_range").alias("_before"),
        ),
        "ranges",
    )
    inside = F.col("_range").between(F.col("_from"), F.col("_to"))
    likely = hist.join(_busiest(spans, keys, "_n"), keys, "left").where(F.coalesce(inside, F.lit(True))).select(*hist.columns)
    by_amount = Window.partitionBy(*keys).orderBy("amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (
        likely.join(spans, keys).where(inside)
        .withColumn("_cum", F.col("_before") + F.sum("c").over(by_amount))
        .groupBy(*keys)
        .agg(
            F.first("_n").alias("rows"),
            F.max(F.when(holds(lo, "c"), F.col("amount"))).alias("_vlo"),
            F.max(F.when(holds(hi, "c"), F.col("amount"))).alias("_vhi"),
            F.max(F.pmod(pos, F.lit(100))).alias("_rem"),
        )
    )
    frac = F.col("_rem").cast("decimal(12,2)") / F.lit(100)
    value = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac
    return picked.select(*keys, "rows", F.round(value.cast("double"), 4).alias("threshold"))


def amount_thresholds(history: DataFrame, percent: int = 99, min_rows: int = 20) -> DataFrame:
    """Exact percentile amount threshold per (merchant_id, currency).

    A pair with fewer than ``min_rows`` rows falls back to its currency's
    threshold over all rows of that currency; ``basis`` says which was used.
    The per-pair histogram is one partial aggregate, written to a table of its
    own. Ranges, percentiles and the currency histogram are read from it, so the
    history is scanned once.
    """
    hist = stored(history.groupBy("merchant_id", "currency", "amount").agg(F.count(F.lit(1)).alias("c")), "amounts")
    by_pair = _exact_quantile(hist, ["merchant_id", "currency"], percent)
    by_currency = _exact_quantile(
        hist.groupBy("currency", "amount").agg(F.sum("c").alias("c")), ["currency"], percent
    ).select("currency", F.col("threshold").alias("currency_threshold"))
    return _with_fallback(by_pair, by_currency, min_rows)


def _with_fallback(by_pair: DataFrame, by_currency: DataFrame, min_rows: int) -> DataFrame:
    own = F.col("rows") >= F.lit(min_rows)
    return by_pair.join(by_currency, "currency", "left").select(
        "merchant_id",
        "currency",
        F.col("rows").cast("bigint").alias("rows"),
        F.when(own, F.col("threshold")).otherwise(F.col("currency_threshold")).alias("threshold"),
        F.when(own, F.lit("merchant")).otherwise(F.lit("currency")).alias("basis"),
    )


def amount_thresholds_approx(history: DataFrame, percent: int = 99, min_rows: int = 20, accuracy: int = 10_000) -> DataFrame:
    """Percentile thresholds in bounded memory with ``percentile_approx``.

    Each group keeps a quantile sketch of at most ``accuracy`` entries; the
    rank error is at most ``n / accuracy``. Row counts and the fallback are
    exact.
    """
    p = percent / 100.0
    by_pair = history.groupBy("merchant_id", "currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("amount", p, accuracy).cast("double").alias("threshold"),
    )
    by_currency = history.groupBy("currency").agg(
        F.percentile_approx("amount", p, accuracy).cast("double").alias("currency_threshold")
    )
    return _with_fallback(by_pair, by_currency, min_rows)


def percentile_outliers(payments: DataFrame, thresholds: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Payments strictly above their (merchant_id, currency) threshold, with
    the further payment columns named in ``carry``.

    The thresholds table has one row per pair; Spark broadcasts it only
    when its measured size is under the broadcast limit and shuffles both
    sides otherwise. Before that, the usual payments of the busiest pairs are left
    out where they are read. A stream's batches are small enough without that step.
    """
    keys = ["merchant_id", "currency"]
    rows = payments.select("event_id", "event_ts", "user_id", "merchant_id", "currency", "amount", *carry)
    if not payments.isStreaming:
        thresholds = stored(thresholds.select(*keys, "rows", "threshold"), "thresholds")
        known = _busiest(thresholds, keys, "rows").select(*keys, F.col("threshold").alias("_known"))
        rows = rows.join(known, keys, "left").where(F.coalesce(F.col("amount") > F.col("_known"), F.lit(True)))
    return (
        rows.join(thresholds.select(*keys, "threshold"), keys, "inner")
        .where(F.col("amount") > F.col("threshold"))
        .select("event_id", "event_ts", "user_id", "merchant_id", "currency", "amount", "threshold", *carry)
    )


# --- impossible travel ---------------------------------------------------------

GEO_COLUMNS = [
    "event_id",
    "user_id",
    "merchant_id",
    "prev_event_ts",
    "event_ts",
    "prev_city",
    "city",
    "distance_km",
    "speed_kmh",
]

_POINT = ["event_ts", "event_id", "merchant_id", "city", "lat", "lon"]

# A user with more located payments than this is busy.
BUSY_USER_ROWS = 10_000
MOST_BUSY_USERS = 10_000


def _busy_users(located: DataFrame) -> DataFrame:
    """Users with so many payments that one task should not sort them all. The
    list has at most ``MOST_BUSY_USERS`` rows, so it can be broadcast at any size."""
    counts = located.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > F.lit(BUSY_USER_ROWS))
    return counts.orderBy(F.desc("_rows"), "user_id").limit(MOST_BUSY_USERS).select(F.col("user_id").alias("_busy_user"), F.lit(True).alias("_busy"))


def consecutive_hops(payments: DataFrame, bucket: str = "minute", carry: tuple[str, ...] = ()) -> DataFrame:
    """Pair each located payment with the same user's previous one, in
    (event_ts, event_id) order. ``carry`` names further columns of the later
    payment to keep.

    Most users' rows are sorted in one group, where the previous row comes from
    ``lag``. A busy user's rows are grouped by time bucket too, so that they are
    spread over many tasks. A bucket's first row follows the last row of the
    user's previous bucket; for that, only the first and last rows of the
    buckets are put in order per user, at most two for each bucket.
    """
    located = payments.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    rows = located.join(F.broadcast(_busy_users(located)), F.col("user_id").eqNullSafe(F.col("_busy_user")), "left").select(
        "user_id", *_POINT, *carry, F.when(F.col("_busy"), F.date_trunc(bucket, "event_ts")).alias("_bucket"))
    inside = Window.partitionBy("user_id", "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in [*_POINT, *carry]])
    ordered = rows.select(
        "*",
        F.row_number().over(inside).alias("_rn"),
        F.lead(F.lit(1)).over(inside).isNull().alias("_last"),
        F.lag(F.struct(*_POINT)).over(inside).alias("_prev"),
    )
    by_user = Window.partitionBy("user_id").orderBy("_bucket", "_rn")
    ends = ordered.where(F.col("_bucket").isNotNull() & ((F.col("_rn") == 1) | F.col("_last"))).withColumn(
        "_prev", F.lag(F.struct(*_POINT)).over(by_user)).where(F.col("_rn") == 1)
    columns = ["user_id", *_POINT, *carry, *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in _POINT]]
    return ordered.where(F.col("_rn") > 1).select(*columns).union(ends.select(*columns)).where(F.col("prev_event_ts").isNotNull())


def geo_velocity(payments: DataFrame, min_km: float = 100.0, max_kmh: float = 1000.0, bucket: str = "minute", carry: tuple[str, ...] = ()) -> DataFrame:
    """Impossible travel: hops of at least ``min_km`` faster than ``max_kmh``,
    with the further columns of the later payment named in ``carry``."""
    return flag_hops(consecutive_hops(payments, bucket, carry), min_km, max_kmh, carry)


def flag_hops(hops: DataFrame, min_km: float = 100.0, max_kmh: float = 1000.0, carry: tuple[str, ...] = ()) -> DataFrame:
    """Keep the hops of at least ``min_km`` faster than ``max_kmh``.

    Distance is haversine on a 6371 km sphere; elapsed time is floored at
    one second, so equal timestamps count as one second apart. ``hops``
    holds each point with its predecessor's ``prev_*`` columns.
    """
    seconds = F.greatest(
        (ntz_to_micros(F.col("event_ts")) - ntz_to_micros(F.col("prev_event_ts"))).cast("double") / F.lit(1e6),
        F.lit(1.0),
    )
    dist = haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    return (
        hops.select(
            "event_id",
            "user_id",
            "merchant_id",
            "prev_event_ts",
            "event_ts",
            "prev_city",
            "city",
            dist.alias("distance_km"),
            (dist / (seconds / F.lit(3600.0))).alias("speed_kmh"),
            *carry,
        )
        .where((F.col("distance_km") >= F.lit(min_km)) & (F.col("speed_kmh") > F.lit(max_kmh)))
    )


# --- signal vector and classification -------------------------------------------

def signal_vector(scores: DataFrame, geo_hops: DataFrame, outliers: DataFrame, size_seconds: int = 60) -> DataFrame:
    """One row per merchant window with every signal.

    Event-level signals are first reduced to counts per merchant window, so
    the joins are between window-grain tables and the raw event rows never
    meet the window table.
    """
    def per_window(df: DataFrame, name: str) -> DataFrame:
        return (
            df.select("merchant_id", window_start_ntz(F.col("event_ts"), size_seconds).alias("window_start"))
            .groupBy("merchant_id", "window_start")
            .agg(F.count(F.lit(1)).alias(name))
        )

    return (
        scores.select("merchant_id", "window_start", "txn_count", "declined_count", "decline_rate", "z_count", "z_amount")
        .join(per_window(geo_hops, "geo_hops"), MERCHANT_KEYS, "left")
        .join(per_window(outliers, "outliers"), MERCHANT_KEYS, "left")
        .withColumn("geo_hops", F.coalesce(F.col("geo_hops"), F.lit(0)).cast("bigint"))
        .withColumn("outliers", F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint"))
    )


# Signal order, conditions and the action paired with each signal; the first
# match wins, and a window with no match is not an alert.
SIGNAL_RULES = [
    ("volume_spike", "throttle_merchant"),
    ("geo_velocity", "step_up_auth"),
    ("decline_spike", "throttle_merchant"),
    ("value_spike", "fraud_suspected"),
    ("amount_outlier", "log_and_monitor"),
]


def _conditions(z: float = 3.0, min_txn: int = 10, decline_rate: float = 0.25, min_declines: int = 5) -> list[Column]:
    t = F.col("txn_count")
    return [
        (F.col("z_count") >= F.lit(z)) & (t >= F.lit(min_txn)),
        F.col("geo_hops") > F.lit(0),
        (F.col("decline_rate") >= F.lit(decline_rate)) & (t >= F.lit(min_declines)),
        (F.col("z_amount") >= F.lit(z)) & (t >= F.lit(min_txn)),
        F.col("outliers") > F.lit(0),
    ]


def classify_signals(vector: DataFrame, **thresholds) -> DataFrame:
    """Primary signal and recommended action per merchant window; windows
    without a signal are dropped. NULL z-scores never match."""
    signal = None
    action = None
    for cond, (name, act) in zip(_conditions(**thresholds), SIGNAL_RULES):
        cond = F.coalesce(cond, F.lit(False))
        signal = F.when(cond, F.lit(name)) if signal is None else signal.when(cond, F.lit(name))
        action = F.when(cond, F.lit(act)) if action is None else action.when(cond, F.lit(act))
    return (
        vector.select("*", signal.alias("primary_signal"), action.alias("recommended_action"))
        .where(F.col("primary_signal").isNotNull())
        .select("merchant_id", "window_start", "txn_count", "declined_count", "z_count", "primary_signal", "recommended_action")
    )
