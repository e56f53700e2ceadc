"""Predictive and statistical reports built on the session and transaction models.

Training and scoring run on Spark ML (distributed); per-day statistics run
as windows over one-row-per-day tables, whose size is bounded by the
calendar rather than by traffic.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.columns import money, parse_yyyymmdd
from clickmart.operators.cooccurrence import cooccurrence_counts
from clickmart.operators.relational import top_n_per_group
from clickmart.operators.sequence import with_next, with_previous, with_running_max
from clickmart.plans.funnel import identified_events
from clickmart.sources.io import ensure_checkpoint_dir

# Event names counted as behaviour features before checkout.
BEHAVIOUR_EVENTS = [
    "page_view",
    "view_item",
    "view_item_list",
    "select_item",
    "add_to_cart",
    "scroll",
    "user_engagement",
    "view_promotion",
    "select_promotion",
]


def session_behaviour(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per-session features from events before the session's first checkout (all events when none)."""
    cut = sessions.select("user_pseudo_id", "ga_session_id", "first_begin_checkout_at")
    ev = identified_events(events).join(cut, ["user_pseudo_id", "ga_session_id"])
    ev = ev.where(F.col("first_begin_checkout_at").isNull() | (F.col("event_timestamp") < F.col("first_begin_checkout_at")))
    feats = ev.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.count(F.lit(1)).alias("f_events"),
        *[F.count_if(F.col("event_name") == F.lit(n)).alias(f"f_{n}") for n in BEHAVIOUR_EVENTS],
        F.sum(F.coalesce("engagement_time_msec", F.lit(0))).alias("f_engagement_msec"),
        F.max(F.when(F.col("session_engaged") == F.lit("1"), 1).otherwise(0)).alias("f_engaged"),
        F.min("ga_session_number").alias("f_session_number"),
        (F.max("event_timestamp").cast("double") - F.min("event_timestamp").cast("double")).alias("f_seconds"),
    )
    base = sessions.select(
        "session_key", "user_pseudo_id", "ga_session_id", "session_date", "device_category", "traffic_medium",
        F.col("has_valid_purchase").cast("double").alias("label"),
    )
    return base.join(feats, ["user_pseudo_id", "ga_session_id"], "left").na.fill(0)


def purchase_propensity(events: DataFrame, sessions: DataFrame, cutoff: str = "20250101") -> DataFrame:
    """Purchase probability of each session from ``cutoff`` on, trained on earlier sessions.

    Logistic regression over counts of pre-checkout behaviour, engaged time,
    session number and one-hot device and medium.
    """
    data = session_behaviour(events, sessions)
    numeric = [c for c in data.columns if c.startswith("f_")]
    logs = [F.log1p(F.col(c).cast("double")).alias(c) for c in numeric]
    data = data.select("session_key", "session_date", "label", "device_category", "traffic_medium", *logs)
    # Every training step and the scoring read these rows, so the events behind them are read only once.
    ensure_checkpoint_dir(events.sparkSession)
    data = data.na.fill({"device_category": "(null)", "traffic_medium": "(null)"}).checkpoint()
    stages = [
        StringIndexer(inputCols=["device_category", "traffic_medium"], outputCols=["_dev", "_med"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_dev", "_med"], outputCols=["_dev_v", "_med_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*numeric, "_dev_v", "_med_v"], outputCol="features"),
        LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0),
    ]
    train = data.where(F.col("session_date") < F.lit(cutoff))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data.where(F.col("session_date") >= F.lit(cutoff)))
    return scored.select("session_key", vector_to_array("probability")[1].alias("score"))


def customer_segments(transactions: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of each buyer, scored 1-5 by quintile, and a named segment.

    Quintile cut points are approximate percentiles over all buyers (one
    small row), so scoring is a broadcast of five numbers per measure.
    """
    buyers = transactions.where(F.col("user_pseudo_id").isNotNull())
    last_day = buyers.agg(F.max(parse_yyyymmdd("transaction_date")).alias("_asof"))
    rfm = buyers.groupBy("user_pseudo_id").agg(
        F.max(parse_yyyymmdd("transaction_date")).alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(money("purchase_revenue")).cast("double").alias("monetary"),
    )
    rfm = rfm.join(F.broadcast(last_day), how="inner", on=F.lit(True)).withColumn(
        "recency_days", F.datediff("_asof", "_last")
    )
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = rfm.agg(
        F.percentile_approx("recency_days", probs, 10_000).alias("_rc"),
        F.percentile_approx("frequency", probs, 10_000).alias("_fc"),
        F.percentile_approx("monetary", probs, 10_000).alias("_mc"),
    )
    scored = rfm.join(F.broadcast(cuts), how="inner", on=F.lit(True))

    def score(col: str, cuts_col: str, ascending: bool) -> F.Column:
        above = F.size(F.filter(F.col(cuts_col), lambda c: F.col(col) > c))
        return (F.lit(5) - above if ascending else F.lit(1) + above).cast("int")

    scored = scored.select(
        "user_pseudo_id",
        "recency_days",
        "frequency",
        "monetary",
        score("recency_days", "_rc", True).alias("r_score"),
        score("frequency", "_fc", False).alias("f_score"),
        score("monetary", "_mc", False).alias("m_score"),
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((r >= 4) & (f + m >= 8), "champions")
        .when((f >= 4) & (r >= 3), "loyal")
        .when((r <= 2) & (f + m >= 7), "at_risk")
        .when(r >= 4, "new_or_promising")
        .when(m >= 4, "big_spenders")
        .otherwise("hibernating")
    )
    return scored.withColumn("segment", segment)


def daily_sales_series(transactions: DataFrame) -> DataFrame:
    """Revenue and orders per transaction date, with days without orders filled as 0."""
    daily = transactions.groupBy(parse_yyyymmdd("transaction_date").alias("day")).agg(
        F.sum(money("purchase_revenue")).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
    )
    span = daily.agg(F.min("day").alias("a"), F.max("day").alias("b"))
    days = span.select(F.explode(F.sequence("a", "b")).alias("day"))
    return days.join(daily, "day", "left").na.fill({"revenue": 0.0, "transactions": 0})


def daily_revenue_anomalies(transactions: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue or order count sits more than ``threshold`` standard deviations from the trailing mean.

    The trailing window covers the previous ``window_days`` days (at least
    seven needed). The window runs over one row per day.
    """
    s = daily_sales_series(transactions)
    w = Window.orderBy("day").rowsBetween(-window_days, -1)
    stats = s.select(
        "day",
        "revenue",
        "transactions",
        F.avg("revenue").over(w).alias("expected_revenue"),
        F.stddev_samp("revenue").over(w).alias("_rsd"),
        F.avg("transactions").over(w).alias("expected_transactions"),
        F.stddev_samp("transactions").over(w).alias("_tsd"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    rz = F.try_divide(F.col("revenue") - F.col("expected_revenue"), F.col("_rsd"))
    tz = F.try_divide(F.col("transactions") - F.col("expected_transactions"), F.col("_tsd"))
    out = stats.select(
        F.col("day").alias("event_date"),
        "revenue",
        "transactions",
        "expected_revenue",
        rz.alias("revenue_z"),
        "expected_transactions",
        tz.alias("transactions_z"),
        ((F.col("_n") >= 7) & ((F.abs(rz) > threshold) | (F.abs(tz) > threshold))).alias("is_anomaly"),
    )
    return out.withColumn("is_anomaly", F.coalesce("is_anomaly", F.lit(False)))


def revenue_forecast(transactions: DataFrame, horizon: int = 14) -> DataFrame:
    """Daily revenue for the ``horizon`` days after the data ends: linear trend plus day-of-week effects.

    Fitted with Spark ML linear regression on the daily series; the band is
    plus or minus 1.96 residual standard deviations.
    """
    s = daily_sales_series(transactions)
    start = s.agg(F.min("day").alias("_d0"))

    def design(df: DataFrame) -> DataFrame:
        df = df.join(F.broadcast(start), how="inner", on=F.lit(True)).withColumn(
            "t", F.datediff("day", "_d0").cast("double")
        )
        dows = [F.when(F.dayofweek("day") == d, 1.0).otherwise(0.0).alias(f"dow{d}") for d in range(2, 8)]
        return df.select("*", *dows)

    features = ["t"] + [f"dow{d}" for d in range(2, 8)]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    train = assembler.transform(design(s))
    model = LinearRegression(labelCol="revenue", regParam=0.0).fit(train)
    sigma = float(np.sqrt(model.summary.meanSquaredError))
    last = s.agg(F.max("day").alias("_last"))
    future = last.select(F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("day"))
    pred = model.transform(assembler.transform(design(future)))
    return pred.select(
        F.col("day").alias("forecast_date"),
        F.col("prediction").alias("forecast_revenue"),
        (F.col("prediction") - F.lit(1.96 * sigma)).alias("lower_revenue"),
        (F.col("prediction") + F.lit(1.96 * sigma)).alias("upper_revenue"),
    )


# Markov-chain attribution.

# Channels whose transitions are solved as one matrix, and the chance below which a longer journey is left off.
MATRIX_CHANNELS, LEAST_CHANCE = 500, 1e-10

START, CONVERSION, NULL = "(start)", "(conversion)", "(null)"


def journey_steps(sessions: DataFrame) -> DataFrame:
    """Channel transitions of user journeys, one journey per conversion, as (from, to, count, revenue)."""
    hour = F.floor(F.unix_micros("session_started_at") / F.lit(3_600_000_000))
    s = sessions.select(
        "user_pseudo_id",
        "session_started_at",
        "session_key",
        F.concat_ws(" / ", F.coalesce("traffic_source", F.lit("(none)")), F.coalesce("traffic_medium", F.lit("(none)"))).alias("channel"),
        F.col("has_valid_purchase").alias("converted"),
        "purchase_revenue",
        F.when(F.col("has_valid_purchase"), F.unix_micros("session_started_at")).alias("_conv"),
    )
    order = ["session_started_at", "session_key"]
    s = with_running_max(s, ["user_pseudo_id"], order, "_conv", hour, "_conv_upto")
    s = with_previous(s, ["user_pseudo_id"], order, ["_conv_upto"], hour)
    s = s.withColumn("journey", F.coalesce("prev__conv_upto", F.lit(-1)))
    s = with_next(s, ["user_pseudo_id", "journey"], order, ["channel"], hour)
    first = with_previous(s, ["user_pseudo_id", "journey"], order, ["channel"], hour).where(
        F.col("prev_channel").isNull()
    )
    starts = first.select(F.lit(START).alias("src"), F.col("channel").alias("dst"), F.lit(0.0).alias("revenue"))
    moves = s.select(
        F.col("channel").alias("src"),
        F.when(F.col("converted"), F.lit(CONVERSION)).when(F.col("next_channel").isNull(), F.lit(NULL))
        .otherwise(F.col("next_channel")).alias("dst"),
        F.when(F.col("converted"), F.col("purchase_revenue")).otherwise(F.lit(0.0)).alias("revenue"),
    )
    return starts.unionByName(moves).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n"), F.sum(money("revenue")).cast("double").alias("revenue")
    )


def _transition_matrix(states: list[str], counts: dict) -> tuple[np.ndarray, np.ndarray]:
    """One-step probabilities between transient states (``q``) and into conversion (``r``)."""
    idx = {s: i for i, s in enumerate(states)}
    k = len(states)
    q = np.zeros((k, k))
    r = np.zeros(k)
    out = np.zeros(k)
    for (src, dst), n in counts.items():
        i = idx[src]
        out[i] += n
        if dst == CONVERSION:
            r[i] += n
        elif dst != NULL:
            q[i, idx[dst]] += n
    out[out == 0] = 1.0
    return q / out[:, None], r / out


def removal_effects(states: list[str], counts: dict) -> tuple[float, dict[str, float]]:
    """Conversion probability from the start and each channel's removal effect, from one matrix inverse.

    Removing a channel sends every move into it to the null state. By the
    Markov property, the conversions lost are those of journeys that reach
    the channel: P(convert without c) = p(start) - h(start, c) * p(c), where
    p is the conversion probability from a state and h(start, c) =
    N[start, c] / N[c, c] the probability of ever reaching c, with N = (I -
    Q)^-1 the expected visits. One inverse serves every channel, instead of
    one solve per removed channel.
    """
    q, r = _transition_matrix(states, counts)
    visits = np.linalg.inv(np.eye(len(states)) - q)
    p = visits @ r
    s = states.index(START)
    base = float(p[s])
    effects = {}
    for j, c in enumerate(states):
        if c == START:
            continue
        without = base - visits[s, j] / visits[j, j] * p[j]
        effects[c] = float(1.0 - without / base) if base > 0 else 0.0
    return base, effects


def removal_effects_by_rounds(steps: DataFrame, least: float = LEAST_CHANCE) -> DataFrame:
    """``(channel, removal_effect)`` as in ``removal_effects``, without a matrix, for any number of channels.

    A journey sets out from the start and from every channel. Each round moves
    its chances one step on, by a join with the steps, until less than ``least``
    is left of them. Summed up, they tell how often a journey from the start
    comes to a channel, how often one from a channel comes back, and how many
    convert.
    """
    ensure_checkpoint_dir(steps.sparkSession)
    out = steps.groupBy("src").agg(F.sum("n").alias("all"))
    moves = steps.join(out, "src").select(F.col("src").alias("state"), "dst", (F.col("n") / F.col("all")).alias("chance")).checkpoint()
    onward = moves.where(~F.col("dst").isin(CONVERSION, NULL))
    sold = moves.where(F.col("dst") == CONVERSION).select("state", F.col("chance").alias("sold"))
    states = moves.select("state").union(onward.select("dst")).distinct()
    now = states.select(F.col("state").alias("origin"), "state", F.lit(1.0).alias("chance")).checkpoint()
    rounds = []
    while not now.isEmpty():
        seen = now.join(sold, "state", "left").groupBy("origin").agg(
            F.sum(F.col("chance") * F.col("sold")).alias("converts"),
            F.sum(F.when(F.col("state") == F.col("origin"), F.col("chance"))).alias("returns"),
        )
        reached = now.where(F.col("origin") == START).select(F.col("state").alias("origin"), F.col("chance").alias("reached"))
        rounds.append(seen.unionByName(reached, allowMissingColumns=True).checkpoint())
        moved = now.withColumnRenamed("chance", "so_far").join(onward, "state").groupBy("origin", F.col("dst").alias("state"))
        now = moved.agg(F.sum(F.col("so_far") * F.col("chance")).alias("chance")).where(F.col("chance") > least).checkpoint()
    sums = reduce(DataFrame.unionByName, rounds).groupBy("origin").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("converts", "returns", "reached")]
    )
    base = sums.where(F.col("origin") == START).select(F.col("converts").alias("base"))
    lost = F.col("reached") / F.col("returns") * F.col("converts")
    channels = sums.where(F.col("origin") != START).join(F.broadcast(base), how="inner", on=F.lit(True))
    return channels.select(F.col("origin").alias("channel"), F.coalesce(F.try_divide(lost, F.col("base")), F.lit(0.0)).alias("removal_effect"))


def markov_channel_attribution(sessions: DataFrame) -> DataFrame:
    """Conversions and revenue credited to channels by their removal effect in a first-order Markov chain.

    Sources and media are free text. Up to ``MATRIX_CHANNELS`` channels are
    solved by one matrix inverse, more by rounds of joins.
    """
    spark = sessions.sparkSession
    ensure_checkpoint_dir(spark)
    steps = journey_steps(sessions).checkpoint()
    ends = steps.select(F.col("src").alias("channel")).union(steps.select("dst")).distinct()
    channels = ends.where(~F.col("channel").isin(START, CONVERSION, NULL))
    if channels.count() <= MATRIX_CHANNELS:
        counts = {(r.src, r.dst): r.n for r in steps.collect()}
        names = sorted(r.channel for r in channels.collect())
        effects = removal_effects([START, *names], counts)[1] if names else {}
        effects = spark.createDataFrame(list(effects.items()), "channel string, removal_effect double")
    else:
        effects = removal_effects_by_rounds(steps).checkpoint()
    sold = steps.where(F.col("dst") == CONVERSION).agg(F.sum("n").alias("conversions"), F.sum("revenue").alias("revenue"))
    totals = sold.join(effects.agg(F.sum("removal_effect").alias("effects")), how="inner", on=F.lit(True))
    share = F.coalesce(F.try_divide(F.col("removal_effect"), F.col("effects")), F.lit(0.0))
    return effects.join(F.broadcast(totals), how="inner", on=F.lit(True)).select(
        "channel",
        "removal_effect",
        (share * F.coalesce("conversions", F.lit(0))).alias("attributed_conversions"),
        (share * F.coalesce("revenue", F.lit(0.0))).alias("attributed_revenue"),
    )


def product_recommendations(items: DataFrame, n: int = 10, neighbours: int = 50) -> DataFrame:
    """Top ``n`` products per user that co-occur (viewed or bought in the same session) with what they touched.

    Item-to-item scores are exact co-occurrence counts over all sessions;
    a user's candidate score sums the scores from every product they
    interacted with, products already touched excluded. Ties go to the
    least product key.

    Scoring every candidate of every product a user touched grows with the
    users times the products' full neighbour lists. Most users are instead
    scored from each product's ``neighbours`` strongest co-occurring
    products: an unlisted candidate scores at most the sum, over the user's
    products, of the weakest listed count (0 for a product whose list is
    complete). Where the ``n``-th best sum of listed counts is above that
    bound, or the bound is 0, the top ``n`` are listed candidates. Exact
    scores are then looked up only for those that can still be among them.
    The remaining users, and those for whom the lookups would outnumber their
    products' full lists, are scored against all neighbours. So the result is
    exact for everyone, and a user's rows grow with the products touched, not
    with their square.
    """
    from clickmart.functions.columns import composite_key, normalize_name
    from clickmart.plans.reports import kept_item_name

    touched = items.where(
        F.col("event_name").isin("view_item", "add_to_cart", "purchase")
        & kept_item_name()
        & F.col("user_pseudo_id").isNotNull()
    ).select(
        "user_pseudo_id",
        composite_key("user_pseudo_id", "ga_session_id").alias("session_key"),
        normalize_name("item_name").alias("product"),
    )
    pairs = cooccurrence_counts(touched, "session_key", "product")
    sym = pairs.select(F.col("item_a").alias("product"), F.col("item_b").alias("candidate"), "together").unionByName(
        pairs.select(F.col("item_b").alias("product"), F.col("item_a").alias("candidate"), "together")
    )
    # Both are read many times below.
    ensure_checkpoint_dir(items.sparkSession)
    sym = sym.checkpoint()
    mine = touched.select("user_pseudo_id", "product").distinct().checkpoint()
    order = [F.desc("score"), F.asc("candidate")]

    listed = top_n_per_group(sym, ["product"], [F.desc("together"), F.asc("candidate")], neighbours, "_nr")
    possible = possible_candidates(mine, listed.checkpoint(), neighbours, n).checkpoint()
    unsure = F.col("most") > F.col("least")
    lookups = possible.groupBy("user_pseudo_id").agg(F.count_if(unsure).alias("_unsure"))
    lists = sym.groupBy("product").agg(F.count("*").alias("_listed"))
    work = mine.join(lists, "product", "left").groupBy("user_pseudo_id").agg(F.count("*").alias("_products"), F.sum("_listed").alias("_full"))
    settled = lookups.join(work, "user_pseudo_id").where(F.col("_unsure") * F.col("_products") <= F.col("_full")).select("user_pseudo_id")
    possible = possible.join(settled, "user_pseudo_id", "left_semi")
    looked_up = (
        possible.where(unsure)
        .select("user_pseudo_id", "candidate")
        .join(mine, "user_pseudo_id")
        .join(sym, ["product", "candidate"])
        .groupBy("user_pseudo_id", "candidate")
        .agg(F.sum("together").alias("score"))
    )
    sure = possible.where(~unsure).select("user_pseudo_id", "candidate", F.col("least").alias("score"))
    quick = top_n_per_group(sure.unionByName(looked_up), ["user_pseudo_id"], order, n)
    rest = mine.join(settled, "user_pseudo_id", "left_anti")
    full = _new_candidates(rest.join(sym, "product"), rest).groupBy("user_pseudo_id", "candidate").agg(
        F.sum("together").alias("score")
    )
    slow = top_n_per_group(full, ["user_pseudo_id"], order, n)
    return quick.unionByName(slow).select(
        "user_pseudo_id", F.col("rank").cast("int"), F.col("candidate").alias("product_key"), "score"
    )


def possible_candidates(mine: DataFrame, listed: DataFrame, neighbours: int, n: int) -> DataFrame:
    """``(user_pseudo_id, candidate, least, most)``: candidates that can be in their user's top ``n``, with bounds of their scores.

    ``listed`` holds the ``neighbours`` strongest candidates of every product,
    numbered by ``_nr``. Users whose top ``n`` may hold an unlisted candidate
    are left out.
    """
    lists = listed.groupBy("product").agg(
        F.collect_list(F.struct("candidate", "together")).alias("_list"),
        F.max(F.when(F.col("_nr") == F.lit(neighbours), F.col("together"))).alias("_cap"),
    )
    # Lists travel whole to their users, so that all sums and ranks of a user are made in one place.
    rows = mine.join(lists, "product", "left").repartition("user_pseudo_id")
    cap, zero = F.coalesce("_cap", F.lit(0).cast("long")), F.lit(0).cast("long")

    def candidate(name: Column, together: Column, seen: Column, own: Column) -> Column:
        return F.struct(name.alias("candidate"), together.alias("together"), seen.alias("seen"), own.alias("own"))

    others = F.transform("_list", lambda c: candidate(c["candidate"], c["together"], cap, F.lit(None).cast("long")))
    touched = F.array(candidate(F.col("product"), zero, zero, cap))
    each = rows.select("user_pseudo_id", F.inline(F.coalesce(F.concat(touched, others), touched)))
    sums = each.groupBy("user_pseudo_id", "candidate").agg(
        F.sum("together").alias("least"), F.sum("seen").alias("_seen"), F.sum("own").alias("_own")
    )
    user = Window.partitionBy("user_pseudo_id")
    sums = sums.withColumn("_bound", F.sum("_own").over(user)).where("_own IS NULL")
    # Products that don't list the candidate add at most their weakest listed count.
    sums = sums.withColumn("most", F.expr("least + _bound - _seen"))
    sums = sums.withColumn("_rank", F.row_number().over(user.orderBy(F.desc("least"), F.asc("candidate"))))
    sums = sums.withColumn("_nth", F.max(F.when(F.col("_rank") == F.lit(n), F.col("least"))).over(user))
    possible = sums.where("(_bound = 0 OR _nth > _bound) AND most >= coalesce(_nth, 0)")
    return possible.select("user_pseudo_id", "candidate", "least", "most")


def _new_candidates(user_candidates: DataFrame, mine: DataFrame) -> DataFrame:
    """Rows whose candidate the user has not touched."""
    return user_candidates.join(
        mine.select("user_pseudo_id", F.col("product").alias("candidate")), ["user_pseudo_id", "candidate"], "left_anti"
    )
