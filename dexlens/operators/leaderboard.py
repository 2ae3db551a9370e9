"""Token leaderboard: volume, rank, price and active traders per snapshot.

``Leaderboard`` builds each step once so the final ``top`` plan shares them
(Spark reuses the identical exchanges).  The steps are:

1. direct legs -> direct volume and the last ``last_n`` ranks per direction,
2. volume-weighted recent price from those legs,
3. significant prices (direct volume above a threshold) value indirect legs,
4. market volume over direct and indirect legs, ranked per snapshot,
5. listed tokens: metadata, a direct price and the listing filter,
6. active traders: distinct senders of swaps containing a listed token.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dexlens.config import MartParams
from dexlens.functions.amounts import amount_parts, double_sum, sum_parts, units_of_parts
from dexlens.operators import trades as T

KEY = ["build_time"]
TOP_COLUMNS = [
    "build_time",
    "address",
    "symbol",
    "price",
    "market_volume",
    "market_volume_rank",
    "active_traders_24",
]


def direct_volume(direct: DataFrame, params: MartParams = MartParams()) -> DataFrame:
    sums = direct.groupBy(*KEY, "token").agg(*amount_parts("amount_native", params.native_decimals))
    return sums.select(*KEY, "token", units_of_parts(params.native_decimals).alias("market_volume_native"))


def last_trades(direct: DataFrame, params: MartParams = MartParams()) -> DataFrame:
    """Ranks per (token, direction), newest first, ties shared; keeps ``rank <= last_n``.

    The filter on ``rank`` lets Spark insert a per-partition group limit before
    the shuffle, so a heavily traded token sends only its newest legs.
    """
    w = Window.partitionBy(*KEY, "token", "direction").orderBy(F.col("swap_time").desc())
    ranked = direct.select(
        *KEY, "id", "token", "direction", "swap_time", "amount_token", "amount_native", F.rank().over(w).alias("rank")
    )
    return ranked.where(F.col("rank") <= params.last_n).withColumn("rank", F.col("rank").cast("long"))


def recent_vwap(last: DataFrame) -> DataFrame:
    """sum(native) / sum(token) over the last trades, exact sums divided as doubles."""
    sums = last.groupBy(*KEY, "token").agg(
        double_sum(F.col("amount_native")).alias("_n"), double_sum(F.col("amount_token")).alias("_t")
    )
    return sums.where(F.col("_t") > 0).select(*KEY, "token", (F.col("_n") / F.col("_t")).alias("price_raw"))


def significant_prices(vwap: DataFrame, dvolume: DataFrame, params: MartParams = MartParams()) -> DataFrame:
    big = dvolume.where(F.col("market_volume_native") > params.significant_volume).select(*KEY, "token")
    return vwap.join(big, KEY + ["token"], "left_semi")


def market_volume(native: DataFrame, params: MartParams = MartParams()) -> DataFrame:
    sums = native.groupBy(*KEY, "token").agg(*amount_parts("amount_native", params.native_decimals))
    return sums.select(*KEY, "token", units_of_parts(params.native_decimals).alias("market_volume"))


def volume_rank(volume: DataFrame) -> DataFrame:
    """1 + the number of tokens with a strictly greater volume in the snapshot; nulls first.

    Tokens are counted per distinct volume.  The counts are added up among volumes with as many digits
    and the same first three, and then over those few groups, so no task ranks a whole snapshot.
    """
    digits = F.col("market_volume").cast("string")
    group = F.coalesce(F.length(digits) * 1000 + F.substring(digits, 1, 3).cast("int"), F.lit(1 << 30))
    counts = volume.groupBy(*KEY, "market_volume").agg(F.count(F.lit(1)).alias("_n")).withColumn("_group", group)
    earlier = (Window.unboundedPreceding, -1)
    above = Window.partitionBy(*KEY).orderBy(F.col("_group").desc()).rowsBetween(*earlier)
    groups = counts.groupBy(*KEY, "_group").agg(F.sum("_n").alias("_n"))
    groups = groups.select(*KEY, "_group", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"))
    inside = Window.partitionBy(*KEY, "_group").orderBy(F.col("market_volume").desc_nulls_first()).rowsBetween(*earlier)
    ranks = counts.withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0))).join(groups, KEY + ["_group"])
    ranks = ranks.select(
        F.col("build_time").alias("_build_time"),
        F.col("market_volume").alias("_volume"),
        (F.col("_above") + F.col("_before") + 1).cast("long").alias("market_volume_rank"),
    )
    same = (F.col("build_time") == F.col("_build_time")) & F.col("market_volume").eqNullSafe(F.col("_volume"))
    return volume.join(ranks, same).select(*volume.columns, "market_volume_rank")


def whole_token_price(price_raw: Column, decimals: Column, native_decimals: int) -> Column:
    """A raw price rescaled to native coins per whole token; null decimals count as the native coin's."""
    d, nd = F.coalesce(decimals, F.lit(native_decimals)), native_decimals
    return (
        F.when(d == nd, price_raw)
        .when(d < nd, price_raw / F.pow(F.lit(10.0), F.lit(nd) - d))
        .otherwise(price_raw * F.pow(F.lit(10.0), d - F.lit(nd)))
    )


def token_prices(vwap: DataFrame, tokens: DataFrame, params: MartParams = MartParams()) -> DataFrame:
    """Native coins per whole token of every token with metadata."""
    joined = vwap.join(tokens.select(F.col("id").alias("token"), "symbol", "decimals"), "token")
    price = whole_token_price(F.col("price_raw"), F.col("decimals"), params.native_decimals)
    return joined.select(*KEY, "token", price.alias("price"), "symbol", "decimals")


def listed_tokens(ranked: DataFrame, prices: DataFrame, params: MartParams = MartParams()) -> DataFrame:
    """Ranked tokens with metadata and a direct price that pass ``rank > cutoff or volume > min``."""
    rule = (F.col("market_volume_rank") > params.rank_cutoff) | (F.col("market_volume") > params.min_volume)
    return ranked.join(prices, KEY + ["token"]).where(rule).select(
        *KEY, "token", "symbol", "price", "market_volume", "market_volume_rank", "decimals"
    )


def token_swaps(trades: DataFrame, listed: DataFrame) -> DataFrame:
    """Each listed token with every window swap that spends or receives it (once per swap)."""
    per_token = trades.select(
        *KEY,
        "id",
        "swap_src_owner",
        F.explode(F.array_distinct(F.array("swap_src_token", "swap_dst_token"))).alias("token"),
    )
    return per_token.join(listed.select(*KEY, "token"), KEY + ["token"], "left_semi")


def active_traders(swaps_of_listed: DataFrame, approximate: bool = False) -> DataFrame:
    """Distinct non-null senders per token: exact, or HyperLogLog with 1% relative error."""
    owner = F.col("swap_src_owner")
    count = F.approx_count_distinct(owner, 0.01) if approximate else F.count_distinct(owner)
    return swaps_of_listed.groupBy(*KEY, "token").agg(count.cast("long").alias("active_traders_24"))


class Leaderboard:
    """All steps of the leaderboard over windowed trades (one or many build times)."""

    def __init__(self, trades: DataFrame, tokens: DataFrame, params: MartParams = MartParams()):
        self.trades = trades
        self.tokens = tokens
        self.params = params

    @cached_property
    def direct(self) -> DataFrame:
        return T.direct_trades(self.trades)

    @cached_property
    def direct_volume(self) -> DataFrame:
        return direct_volume(self.direct, self.params)

    @cached_property
    def last_trades(self) -> DataFrame:
        return last_trades(self.direct, self.params)

    @cached_property
    def vwap(self) -> DataFrame:
        return recent_vwap(self.last_trades)

    @cached_property
    def significant(self) -> DataFrame:
        return significant_prices(self.vwap, self.direct_volume, self.params)

    @cached_property
    def indirect(self) -> DataFrame:
        return T.indirect_trades(self.trades, self.significant)

    @cached_property
    def native(self) -> DataFrame:
        return T.native_trades(self.direct, self.indirect)

    @cached_property
    def market_volume(self) -> DataFrame:
        return market_volume(self.native, self.params)

    @cached_property
    def ranked(self) -> DataFrame:
        return volume_rank(self.market_volume)

    @cached_property
    def prices(self) -> DataFrame:
        return token_prices(self.vwap, self.tokens, self.params)

    @cached_property
    def listed(self) -> DataFrame:
        return listed_tokens(self.ranked, self.prices, self.params)

    @cached_property
    def token_swaps(self) -> DataFrame:
        return token_swaps(self.trades, self.listed)

    def active(self, approximate: bool = False) -> DataFrame:
        return active_traders(self.token_swaps, approximate)

    @cached_property
    def top(self) -> DataFrame:
        return self.listed.join(self.active(), KEY + ["token"]).select(
            "build_time",
            F.col("token").alias("address"),
            "symbol",
            "price",
            "market_volume",
            "market_volume_rank",
            "active_traders_24",
        )


def trader_volume(native: DataFrame, params: MartParams = MartParams()) -> DataFrame:
    """Per wallet: native-valued legs and their volume in whole native units."""
    return (
        native.where(F.col("swap_owner").isNotNull())
        .groupBy(*KEY, "swap_owner")
        .agg(
            F.count(F.lit(1)).cast("long").alias("legs"),
            *amount_parts("amount_native", params.native_decimals),
        )
        .select(*KEY, "swap_owner", "legs", units_of_parts(params.native_decimals).alias("market_volume"))
    )



class GridLeaderboard:
    """The leaderboard at every instant ``first, first+step, .., last`` in one plan.

    A swap created in the step ending at grid instant ``b`` (its *bucket*) is
    in exactly the windows ``b, b+step, .., b+lookback-step``.  So direct
    volumes are summed per bucket and token first, last-trade candidates are
    cut to the newest ``last_n`` ranks per bucket, before anything is spread
    over the windows.  A swap with no native side is valued once for each run
    of windows in which its counter-token's price stays the same, and traders
    are counted as they enter and leave the window.
    """

    def __init__(self, swaps: DataFrame, tokens: DataFrame, first: int, last: int, step: int, params: MartParams = MartParams()):
        if params.lookback % step:
            raise ValueError("the lookback must be a whole number of steps")
        self.tokens = tokens
        self.params = params
        self.first, self.last, self.step = first, last, step
        self.span = params.lookback // step
        bucket = f"{first} + CAST(ceil((created_at - {first}) / {step}) AS BIGINT) * {step}"
        relevant = swaps.where((F.col("created_at") > first - params.lookback) & (F.col("created_at") <= last))
        self.swaps = relevant.withColumn("_bucket", F.expr(bucket))

    def spread(self, df: DataFrame) -> DataFrame:
        """Each bucketed row once per window containing its bucket, as ``build_time``."""
        lo = f"greatest(_bucket, {self.first})"
        hi = f"least(_bucket + {(self.span - 1) * self.step}, {self.last})"
        windows = F.expr(f"if({lo} <= {hi}, sequence({lo}, {hi}, {self.step}), array())")
        return df.select("*", F.explode(windows).alias("_t")).withColumn("build_time", F.timestamp_seconds("_t")).drop("_t", "_bucket")

    @cached_property
    def trades(self) -> DataFrame:
        """Swaps as trade rows, keyed by bucket (not yet spread)."""
        return T.trade_rows(self.swaps.withColumn("build_time", F.col("_bucket")), self.params).withColumnRenamed(
            "build_time", "_bucket"
        )

    @cached_property
    def direct(self) -> DataFrame:
        legs = T.direct_trades(self.trades.withColumnRenamed("_bucket", "build_time"))
        return legs.withColumnRenamed("build_time", "_bucket")

    @cached_property
    def direct_sums(self) -> DataFrame:
        per_bucket = self.direct.groupBy("_bucket", "token").agg(*amount_parts("amount_native", self.params.native_decimals))
        return self.spread(per_bucket).groupBy(*KEY, "token").agg(*sum_parts())

    @cached_property
    def direct_volume(self) -> DataFrame:
        return self.direct_sums.select(*KEY, "token", units_of_parts(self.params.native_decimals).alias("market_volume_native"))

    @cached_property
    def last_trades(self) -> DataFrame:
        w = Window.partitionBy("_bucket", "token", "direction").orderBy(F.col("swap_time").desc())
        candidates = self.direct.select(
            "_bucket", "id", "token", "direction", "swap_time", "amount_token", "amount_native", F.rank().over(w).alias("_r")
        ).where(F.col("_r") <= self.params.last_n).drop("_r")
        return last_trades(self.spread(candidates), self.params)

    @cached_property
    def vwap(self) -> DataFrame:
        return recent_vwap(self.last_trades)

    @cached_property
    def significant(self) -> DataFrame:
        return significant_prices(self.vwap, self.direct_volume, self.params)

    @cached_property
    def price_runs(self) -> DataFrame:
        """Per bucket and counter-token, each significant price with the run of windows it holds for
        (``_from`` to ``_to``) among those that contain the bucket."""
        in_time = Window.partitionBy("token").orderBy("_t")
        prices = self.significant.select("token", "price_raw", F.unix_seconds("build_time").alias("_t"))
        goes_on = (F.lag("_t").over(in_time) == F.col("_t") - self.step) & (F.lag("price_raw").over(in_time) == F.col("price_raw"))
        numbered = prices.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(in_time))
        runs = numbered.groupBy("token", "price_raw", "_run").agg(F.min("_t").alias("_from"), F.max("_t").alias("_to"))
        reach = (self.span - 1) * self.step
        per_bucket = runs.withColumn("_bucket", F.explode(F.expr(f"sequence(_from - {reach}, _to, {self.step})")))
        return per_bucket.select(
            "_bucket",
            F.col("token").alias("counter"),
            "price_raw",
            F.greatest("_from", "_bucket").alias("_from"),
            F.least(F.col("_to"), F.col("_bucket") + reach).alias("_to"),
        )

    @cached_property
    def counter_legs(self) -> DataFrame:
        return T.counter_legs(self.trades.withColumnRenamed("_bucket", "build_time")).withColumnRenamed("build_time", "_bucket")

    @cached_property
    def valued_legs(self) -> DataFrame:
        """Legs without a native side, once for each run of windows (``_from`` to ``_to``) with one price."""
        return self.counter_legs.join(self.price_runs, ["_bucket", "counter"]).withColumn("amount_native", T.counter_value())

    @cached_property
    def indirect_sums(self) -> DataFrame:
        per_run = self.valued_legs.groupBy("token", "_from", "_to").agg(*amount_parts("amount_native", self.params.native_decimals))
        spread = per_run.withColumn("build_time", F.explode(F.expr(f"sequence(_from, _to, {self.step})")))
        return spread.withColumn("build_time", F.timestamp_seconds("build_time")).groupBy(*KEY, "token").agg(*sum_parts())

    @cached_property
    def market_volume(self) -> DataFrame:
        both = self.direct_sums.unionByName(self.indirect_sums)
        total = both.groupBy(*KEY, "token").agg(*sum_parts())
        return total.select(*KEY, "token", units_of_parts(self.params.native_decimals).alias("market_volume"))

    @cached_property
    def ranked(self) -> DataFrame:
        return volume_rank(self.market_volume)

    @cached_property
    def prices(self) -> DataFrame:
        return token_prices(self.vwap, self.tokens, self.params)

    @cached_property
    def listed(self) -> DataFrame:
        return listed_tokens(self.ranked, self.prices, self.params)

    @cached_property
    def sightings(self) -> DataFrame:
        """The steps in which a sender trades a token."""
        traded = F.explode(F.array_distinct(F.array("swap_src_token", "swap_dst_token"))).alias("token")
        return self.trades.select("_bucket", "swap_src_owner", traded).where(F.col("swap_src_owner").isNotNull()).distinct()

    @cached_property
    def stays(self) -> DataFrame:
        """When each sender counts for a token, ``_from`` up to before ``_until``, without overlaps."""
        of_sender = Window.partitionBy("token", "swap_src_owner").orderBy("_bucket")
        until = F.least(F.col("_bucket") + self.span * self.step, F.lead("_bucket").over(of_sender), F.lit(self.last + self.step))
        return self.sightings.select("token", F.greatest("_bucket", F.lit(self.first)).alias("_from"), until.alias("_until"))

    @cached_property
    def active(self) -> DataFrame:
        """Distinct senders per token.  A sender counts from a swap's bucket until the window has left its
        last one behind; such arrivals and departures are summed per instant, then added up over time."""
        end = self.last + self.step
        changes = self.stays.where("_from < _until").select(
            "token", F.expr("inline(array(struct(_from AS _t, 1L AS _n), struct(_until AS _t, -1L AS _n)))")
        )
        of_token = Window.partitionBy("token").orderBy("_t")
        totals = changes.groupBy("token", "_t").agg(F.sum("_n").alias("_n")).select(
            "token", "_t", F.sum("_n").over(of_token).alias("active_traders_24"), F.lead("_t", 1, end).over(of_token).alias("_next")
        )
        windows = F.explode(F.expr(f"sequence(_t, _next - {self.step}, {self.step})"))
        counts = totals.where("_t < _next").withColumn("build_time", windows).select(
            F.timestamp_seconds("build_time").alias("build_time"), "token", "active_traders_24"
        )
        return self.listed.select(*KEY, "token").join(counts, KEY + ["token"], "left").select(
            *KEY, "token", F.coalesce("active_traders_24", F.lit(0).cast("long")).alias("active_traders_24")
        )

    @cached_property
    def top(self) -> DataFrame:
        return self.listed.join(self.active, KEY + ["token"]).select(
            "build_time",
            F.col("token").alias("address"),
            "symbol",
            "price",
            "market_volume",
            "market_volume_rank",
            "active_traders_24",
        )


class LiveGridLeaderboard(GridLeaderboard):
    """The leaderboard at every instant as a refresh at that instant saw it.

    A swap counts in the windows that contain it from the first instant at or after its ``known_at``, and a token is
    listed from its own ``known_at`` on.  ``_bucket`` holds a swap's ``step`` together with that first instant, ``since``,
    so sums and candidates are kept apart by both.
    """

    def __init__(self, swaps: DataFrame, tokens: DataFrame, first: int, last: int, step: int, params: MartParams = MartParams()):
        super().__init__(swaps, tokens, first, last, step, params)
        seconds = "greatest((unix_micros(known_at) + 999999) div 1000000, _bucket)"
        since = f"{first} + CAST(ceil(({seconds} - {first}) / {step}) AS BIGINT) * {step}"
        self.swaps = self.swaps.withColumn("_bucket", F.expr(f"struct(_bucket AS step, {since} AS since)"))

    def spread(self, df: DataFrame) -> DataFrame:
        lo = f"greatest(_bucket.since, {self.first})"
        hi = f"least(_bucket.step + {(self.span - 1) * self.step}, {self.last})"
        windows = F.expr(f"if({lo} <= {hi}, sequence({lo}, {hi}, {self.step}), array())")
        return df.select("*", F.explode(windows).alias("_t")).withColumn("build_time", F.timestamp_seconds("_t")).drop("_t", "_bucket")

    @cached_property
    def valued_legs(self) -> DataFrame:
        legs = self.counter_legs.withColumn("_since", F.col("_bucket.since")).withColumn("_bucket", F.col("_bucket.step"))
        valued = legs.join(self.price_runs, ["_bucket", "counter"]).withColumn("_from", F.greatest("_from", "_since"))
        return valued.where("_from <= _to").withColumn("amount_native", T.counter_value())

    @cached_property
    def prices(self) -> DataFrame:
        known = self.tokens.select(F.col("id").alias("token"), "known_at")
        priced = token_prices(self.vwap, self.tokens, self.params)
        return priced.join(known, "token").where(F.col("known_at") <= F.col("build_time")).drop("known_at")

    @cached_property
    def stays(self) -> DataFrame:
        until = F.least(F.col("_bucket.step") + self.span * self.step, F.lit(self.last + self.step))
        seen = self.sightings.select(
            "token", "swap_src_owner", F.greatest("_bucket.since", F.lit(self.first)).alias("_from"), until.alias("_until")
        ).where("_from < _until")
        earlier = Window.partitionBy("token", "swap_src_owner").orderBy("_from", "_until").rowsBetween(Window.unboundedPreceding, -1)
        return seen.select("token", F.greatest("_from", F.max("_until").over(earlier)).alias("_from"), "_until")
