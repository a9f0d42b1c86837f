"""Analyses of the stored collection of scored posts: the dashboard's numbers.

All operators take the stored table (one row per document, repeats kept) and
return small result tables. Aggregations are keyed by a handful of labels and
buckets, so Spark's partial (map-side) aggregation keeps the shuffle tiny and
a hot label never gathers its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewire.functions.parsing import utc_hour, utc_instant
from pulsewire.functions.scoring import account_size
from pulsewire.operators.ranking import global_rank, top_k_ranked
from pulsewire.schemas import COUNT_FIELDS, STORE_COLUMNS
from pulsewire.session import saved

LABELS = ("Negative", "Neutral", "Positive")
DESCRIBED_METRICS = (*COUNT_FIELDS, "polarity")
WHISKER_REACH = 1.5


def _labelled(store: DataFrame) -> DataFrame:
    return store.where(F.col("sentiment").isNotNull())


def _usable(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value)


def filter_sentiment(store: DataFrame, label: str) -> DataFrame:
    """The documents of one stored label (exact match)."""
    return store.where(F.col("sentiment") == label)


def order_by_sentiment(df: DataFrame) -> DataFrame:
    """Rows in the fixed label order Negative, Neutral, Positive (others after, nulls last)."""
    rank = F.array_position(F.array(*[F.lit(x) for x in LABELS]), F.col("sentiment"))
    return df.orderBy(F.when(rank > 0, rank).otherwise(F.lit(len(LABELS) + 1)), F.col("sentiment").asc_nulls_last())


def post_listing(store: DataFrame) -> DataFrame:
    """The columns of the dashboard's post table."""
    return store.select("user_name", "text", "polarity", "sentiment", "created_at")


def post_count(store: DataFrame) -> DataFrame:
    """Number of stored documents, repeats and all-null rows included."""
    return store.agg(F.count(F.lit(1)).alias("nb_tweet"))


def sentiment_counts(store: DataFrame) -> DataFrame:
    """Rows per stored label; null labels join no group."""
    return _labelled(store).groupBy("sentiment").agg(F.count(F.lit(1)).alias("nb_sentiment"))


def sentiment_share(store: DataFrame) -> DataFrame:
    """Rows per label and their percentage of all labelled rows."""
    counts = sentiment_counts(store)
    total = counts.select(F.sum("nb_sentiment")).scalar()
    return counts.withColumn("percent", F.lit(100.0) * F.col("nb_sentiment") / total)


def with_account_size(store: DataFrame, followers: str = "user_follower") -> DataFrame:
    """Add account_size: small below 100 followers, medium below 1000, else big."""
    return store.withColumn("account_size", account_size(followers))


def account_sizes(store: DataFrame) -> DataFrame:
    """Each document's id, follower count and account-size bucket."""
    return store.select("_id", "user_follower", account_size("user_follower").alias("account_size"))


def sentiment_by_account_size(store: DataFrame) -> DataFrame:
    """Rows per (label, account size): the dashboard's main chart."""
    return (
        _labelled(store)
        .groupBy("sentiment", account_size("user_follower").alias("account_size"))
        .agg(F.count(F.lit(1)).alias("nb_tweet"))
    )


def polarity_bins(polarity: Column, width: float = 0.1) -> Column:
    """Integer bin of a polarity in [-1, 1], computed on 4-decimal integers.

    Integer arithmetic keeps 0.7 in bin 17 and -0.9 in bin 1, where floating
    division would put them one bin low; 1.0 joins the last bin.
    """
    w4 = int(round(width * 10000))
    last = int(round(20000 / w4)) - 1
    p4 = F.round(polarity * 10000).cast("bigint")
    raw = F.floor((p4 + 10000) / F.lit(w4)).cast("int")
    return F.when(raw == last + 1, F.lit(last)).otherwise(raw)


def polarity_histogram(store: DataFrame, width: float = 0.1) -> DataFrame:
    """Rows per non-empty polarity bin, with the bin's bounds."""
    binned = store.where(_usable(F.col("polarity"))).groupBy(
        polarity_bins(F.col("polarity"), width).alias("bin")).agg(F.count(F.lit(1)).alias("nb_tweet"))
    w4 = int(round(width * 10000))
    lo = (F.col("bin") * F.lit(w4) - F.lit(10000)) / F.lit(10000.0)
    return binned.select("bin", lo.alias("lo"), (lo + F.lit(width)).alias("hi"), "nb_tweet")


def value_counts(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, value, cnt): the multiset of usable values per group.

    Combining equal values first bounds everything downstream by the number of
    distinct values per group rather than by rows.
    """
    return rows.where(_usable(F.col(value))).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))


def coarse_range(value: Column) -> Column:
    """A number that never falls as ``value`` rises: one for each 3% of a value's size, on either side of 0."""
    size = F.least(F.greatest(F.ln(F.abs(value)) * 32, F.lit(-49_999.0)), F.lit(49_999.0)) + 50_000
    return F.when(value == 0, F.lit(0)).otherwise(F.when(value > 0, F.floor(size)).otherwise(-F.floor(size))).cast("int")


def exact_quantiles(counts: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                    method: str = "linear") -> DataFrame:
    """Exact quantiles per group from a value-count table.

    ``linear``: with sorted x0..x(n-1) and h = (n-1)p, x(⌊h⌋) + (h-⌊h⌋)(x(⌊h⌋+1) - x(⌊h⌋)).
    ``hazen``: with sorted x1..xn and h = np + 0.5 clamped to [1, n], the same
    interpolation on 1-based ranks. Returns keys, n and one column per entry of ``probs``.

    Values are first counted in coarse ranges, a few hundred in each group. These
    tell in which range each wanted rank lies, and only the values there are
    put in order, so no group is ever sorted as a whole.
    """
    if method not in ("linear", "hazen"):
        raise ValueError("method must be 'linear' or 'hazen'")
    n = F.col("__n")
    places = {name: (n - 1) * F.lit(p) + 1 if method == "linear" else F.least(F.greatest(n * F.lit(p) + F.lit(0.5), F.lit(1.0)), n.cast("double"))
              for name, p in probs.items()}
    ranks = [F.floor(place) + i for place in places.values() for i in (0, 1)]

    up_to_here = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = counts.groupBy(*keys, coarse_range(F.col(value)).alias("__range")).agg(F.sum("cnt").alias("__size"))
    ranges = ranges.withColumns({"__stop": F.sum("__size").over(up_to_here), "__n": F.sum("__size").over(Window.partitionBy(*keys))})
    ranges = ranges.withColumn("__start", F.col("__stop") - F.col("__size"))
    wanted = ranges.where(F.exists(F.array(*ranks), lambda rank: (rank > F.col("__start")) & (rank <= F.col("__stop"))))

    near = counts.withColumn("__range", coarse_range(F.col(value))).join(wanted, [*keys, "__range"])
    within = Window.partitionBy(*keys, "__range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    near = near.withColumn("__cum", F.col("__start") + F.sum("cnt").over(within))
    at = lambda rank: F.min(F.when(F.col("__cum") >= rank, F.col(value)))
    found = near.groupBy(*keys, "__n").agg(*[at(rank).alias(f"__{i}") for i, rank in enumerate(ranks)])
    out = []
    for i, (name, place) in enumerate(places.items()):
        low, high = F.col(f"__{2 * i}"), F.coalesce(F.col(f"__{2 * i + 1}"), F.col(f"__{2 * i}"))
        out.append((low + (place - F.floor(place)) * (high - low)).alias(name))
    return found.select(*keys, n.cast("bigint").alias("n"), *out)


def polarity_box(store: DataFrame, method: str = "linear") -> DataFrame:
    """Box-plot summary of polarity per label: n, quartiles and whiskers.

    Whiskers are the most extreme values within 1.5 IQR of the box. Everything
    is derived from the saved counts of distinct values.
    """
    counts = saved(value_counts(_labelled(store), ["sentiment"], "polarity"), "polarity_counts")
    boxes = exact_quantiles(counts, ["sentiment"], "polarity",
                            {"q1": 0.25, "median": 0.5, "q3": 0.75}, method)
    reach = WHISKER_REACH * (F.col("q3") - F.col("q1"))
    # The boxes ride along with the values, so that they are computed once.
    return counts.join(boxes, "sentiment").groupBy("sentiment", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("polarity") >= F.col("q1") - reach, F.col("polarity"))).alias("lower_whisker"),
        F.max(F.when(F.col("polarity") <= F.col("q3") + reach, F.col("polarity"))).alias("upper_whisker"))


def polarity_box_approx(store: DataFrame, k: int = 1000) -> DataFrame:
    """``polarity_box`` from a mergeable summary of each label's values, for streams and very large groups.

    Quartiles and whiskers lie less than 1% of the values from the exact ones;
    whiskers are looked for among 201 values, evenly spread by rank.
    """
    boxes = _labelled(store).where(_usable(F.col("polarity"))).groupBy("sentiment").agg(F.count("polarity").alias("n"), F.kll_sketch_agg_double("polarity", k).alias("sketch"))
    boxes = boxes.select("sentiment", "n", F.kll_sketch_get_quantile_double("sketch", F.lit([i / 200 for i in range(201)])).alias("v"))
    boxes = boxes.select("*", *[F.get("v", F.lit(i)).alias(name) for name, i in (("q1", 50), ("median", 100), ("q3", 150))])
    reach = WHISKER_REACH * (F.col("q3") - F.col("q1"))
    return boxes.select("sentiment", "n", "q1", "median", "q3",
                        F.array_min(F.filter("v", lambda x: x >= F.col("q1") - reach)).alias("lower_whisker"),
                        F.array_max(F.filter("v", lambda x: x <= F.col("q3") + reach)).alias("upper_whisker"))


def polarity_outliers(store: DataFrame, method: str = "linear") -> DataFrame:
    """Documents whose polarity lies beyond their label's whiskers."""
    box = polarity_box(store, method).select("sentiment", "lower_whisker", "upper_whisker")
    rows = _labelled(store).where(_usable(F.col("polarity")))
    return (
        rows.join(box, "sentiment")
        .where((F.col("polarity") < F.col("lower_whisker")) | (F.col("polarity") > F.col("upper_whisker")))
        .select("_id", "sentiment", "tweet_id", "polarity")
    )


def _metric_values(store: DataFrame, metrics=DESCRIBED_METRICS) -> DataFrame:
    stacked = _labelled(store).select(
        "sentiment",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                            for m in metrics])).alias("__m"),
    )
    return stacked.select("sentiment", "__m.metric", "__m.value").where(_usable(F.col("value")))


def _describe_frame(store: DataFrame, metrics) -> DataFrame:
    labels = _labelled(store).select("sentiment").distinct()
    return labels.select("sentiment", F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"))


_DESCRIBE_COLUMNS = ["sentiment", "metric", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def describe_by_sentiment(store: DataFrame, metrics=DESCRIBED_METRICS) -> DataFrame:
    """count, mean, sample std, min, linear quartiles and max per label and metric.

    The store is read once, for the number of rows of each (label, metric,
    value); moments and exact quartiles are derived from those counts.
    """
    keys = ["sentiment", "metric"]
    stacked = _labelled(store).select("sentiment", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.when(_usable(F.col(m)), F.col(m)).cast("double").alias("value")) for m in metrics])))
    everything = saved(stacked.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("cnt")), "metric_counts")
    counts = everything.where(F.col("value").isNotNull())
    means = counts.groupBy(*keys).agg(
        F.sum("cnt").alias("count"), (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"))
    moments = counts.join(means, keys).groupBy(*means.columns).agg(F.sum(F.col("cnt") * F.pow(F.col("value") - F.col("mean"), 2)).alias("squares"))
    quart = exact_quantiles(counts, keys, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).drop("n")
    out = everything.select(*keys).distinct().join(moments, keys, "left").join(quart, keys, "left")
    std = F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1)))
    return out.withColumns({"count": F.coalesce(F.col("count"), F.lit(0)).cast("bigint"), "std": std}).select(*_DESCRIBE_COLUMNS)


def describe_by_sentiment_approx(store: DataFrame, metrics=DESCRIBED_METRICS, accuracy: int = 10_000) -> DataFrame:
    """describe_by_sentiment with approximate quartiles from bounded sketches.

    ``percentile_approx`` keeps a fixed-size summary per group and merges them
    across executors, so no group's values are ever held in one place.
    """
    values = _metric_values(store, metrics)
    stats = values.groupBy("sentiment", "metric").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("__q"),
        F.max("value").alias("max"))
    stats = stats.select("*", *[F.col("__q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])]).drop("__q")
    out = _describe_frame(store, metrics).join(stats, ["sentiment", "metric"], "left")
    return out.withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint")).select(*_DESCRIBE_COLUMNS)


def load_snapshot(store: DataFrame) -> DataFrame:
    """The collection coerced to the dashboard's types.

    _id, text and processed_text become strings with null read as 'None';
    polarity becomes a 64-bit float; everything else is unchanged.
    """
    as_text = {c: F.coalesce(F.col(c).cast("string"), F.lit("None")) for c in ("_id", "text", "processed_text")}
    return store.withColumns({**as_text, "polarity": F.col("polarity").cast("double")}).select(*STORE_COLUMNS)


def latest_posts(store: DataFrame) -> DataFrame:
    """Every document, newest arrival (greatest _id) first, with its rank."""
    listing = store.select("_id", "user_name", "text", "polarity", "sentiment", "created_at")
    ranked = global_rank(listing, [F.col("_id").desc()])
    return ranked.select("rank", "_id", "user_name", "text", "polarity", "sentiment", "created_at")


def newest_posts(store: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most recently stored documents, newest first."""
    listing = store.select("_id", "user_name", "text", "polarity", "sentiment", "created_at")
    ranked = top_k_ranked(listing, [F.col("_id").desc()], k)
    return ranked.select("rank", "_id", "user_name", "text", "polarity", "sentiment", "created_at")


def polarity_timeline(store: DataFrame) -> DataFrame:
    """One point per document in creation order (created_at as a string)."""
    points = store.select("_id", "created_at", "polarity", "tweet_id")
    order = [F.col("created_at").asc_nulls_last(), F.col("tweet_id").asc_nulls_last(), F.col("_id").asc()]
    ranked = global_rank(points, order, "position")
    return ranked.select("position", "_id", "created_at", "polarity")


def hourly_polarity(store: DataFrame) -> DataFrame:
    """Per UTC hour of creation: rows, mean polarity and rows per stored label.

    created_at is read as an ISO-8601 instant (fraction and zone optional,
    UTC when absent); rows where it is missing or unreadable are left out.
    """
    hour = utc_hour(utc_instant(F.col("created_at")))
    hourly = store.withColumn("hour", hour).where(F.col("hour").isNotNull()).groupBy("hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(_usable(F.col("polarity")), F.col("polarity"))).alias("mean_polarity"),
        F.count_if(F.col("sentiment") == "Negative").alias("n_negative"),
        F.count_if(F.col("sentiment") == "Neutral").alias("n_neutral"),
        F.count_if(F.col("sentiment") == "Positive").alias("n_positive"),
    )
    return hourly


def dedupe_documents(store: DataFrame) -> DataFrame:
    """Collapse documents equal in every column but _id, keeping the smallest _id.

    Grouping treats nulls as equal. Applying it twice changes nothing.
    """
    fields = [c for c in STORE_COLUMNS if c != "_id"]
    return store.groupBy(*fields).agg(F.min("_id").alias("_id")).select(*STORE_COLUMNS)



def _label_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("sentiment") == "Negative").alias("n_negative"),
        F.count_if(F.col("sentiment") == "Neutral").alias("n_neutral"),
        F.count_if(F.col("sentiment") == "Positive").alias("n_positive"),
        F.avg(F.when(_usable(F.col("polarity")), F.col("polarity"))).alias("mean_polarity"),
    ]


def author_sentiment(store: DataFrame) -> DataFrame:
    """Per author: documents, documents per stored label and mean polarity.

    Ranks authors by volume to expose automated accounts that dominate the
    totals; the alias shown is the latest known one: that of the author's
    document with the greatest _id among those that carry an alias, ties
    going to the greatest alias. Partial aggregation keeps a prolific
    author's rows on their executors.
    """
    known = F.col("user_alias").isNotNull() & F.col("_id").isNotNull()
    return (
        store.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max_by("user_alias", F.when(known, F.struct("_id", "user_alias"))).alias("user_alias"),
             *_label_counts())
    )


def sentiment_by_group(scored: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` (nulls as a value): posts, posts per label and mean polarity."""
    return scored.groupBy(key).agg(*_label_counts())


def keyword_sentiment(store: DataFrame, rules) -> DataFrame:
    """Per keyword clause of the tracking rules: matching documents and their labels.

    A document counts once for every clause its text meets. The clause list
    is small (the rules are read behind a size check), so each document
    carries an array of the clauses it meets and is exploded once.
    """
    clauses = [(i, list(c)) for i, c in enumerate(rules.clauses)]
    if not clauses:
        return store.sparkSession.createDataFrame(
            [], "clause string, n_posts bigint, n_negative bigint, n_neutral bigint, n_positive bigint, "
                "mean_polarity double")
    matched = F.filter(
        F.array(*[F.when(rules.clause_match(terms, "text"), F.lit(" ".join(terms))) for _, terms in clauses]),
        lambda c: c.isNotNull())
    exploded = store.select("sentiment", "polarity", F.explode(matched).alias("clause"))
    return exploded.groupBy("clause").agg(*_label_counts())


# SQL (DuckDB, tables as views under their names) stating what each
# analysis returns; the tests compare the Spark results with them.

POST_COUNT_SQL = "SELECT count(*) AS nb_tweet FROM post_store"

SENTIMENT_COUNTS_SQL = """
SELECT sentiment, count(*) AS nb_sentiment FROM post_store WHERE sentiment IS NOT NULL GROUP BY sentiment
"""

SENTIMENT_SHARE_SQL = """
SELECT sentiment, nb_sentiment, 100.0 * nb_sentiment / sum(nb_sentiment) OVER () AS percent
FROM (SELECT sentiment, count(*) AS nb_sentiment FROM post_store WHERE sentiment IS NOT NULL GROUP BY sentiment)
"""

_ACCOUNT_SIZE_CASE = ("CASE WHEN user_follower < 100 THEN 'small' WHEN user_follower < 1000 THEN 'medium' "
                      "ELSE 'big' END")

ACCOUNT_SIZE_SQL = f"SELECT _id, user_follower, {_ACCOUNT_SIZE_CASE} AS account_size FROM post_store"

SENTIMENT_BY_ACCOUNT_SIZE_SQL = f"""
SELECT sentiment, {_ACCOUNT_SIZE_CASE} AS account_size, count(*) AS nb_tweet
FROM post_store WHERE sentiment IS NOT NULL GROUP BY 1, 2
"""

POLARITY_HISTOGRAM_SQL = """
WITH b AS (
  SELECT (CAST(round(polarity * 10000) AS BIGINT) + 10000) // 1000 AS raw
  FROM post_store WHERE polarity IS NOT NULL AND NOT isnan(polarity)
), c AS (SELECT CAST(CASE WHEN raw = 20 THEN 19 ELSE raw END AS INTEGER) AS bin FROM b)
SELECT bin, (bin - 10) / 10.0 AS lo, (bin - 10) / 10.0 + 0.1 AS hi, count(*) AS nb_tweet FROM c GROUP BY bin
"""

_BOX_TAIL = """
, f AS (SELECT sentiment, n, q1, median, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.sentiment, f.n, f.q1, f.median, f.q3,
       min(v.polarity) FILTER (WHERE v.polarity >= f.lo) AS lower_whisker,
       max(v.polarity) FILTER (WHERE v.polarity <= f.hi) AS upper_whisker
FROM f JOIN v ON v.sentiment = f.sentiment
GROUP BY f.sentiment, f.n, f.q1, f.median, f.q3
"""

_BOX_VALUES = """
WITH v AS (SELECT sentiment, polarity FROM post_store
           WHERE sentiment IS NOT NULL AND polarity IS NOT NULL AND NOT isnan(polarity))
"""

POLARITY_BOX_SQL = _BOX_VALUES + """
, q AS (SELECT sentiment, count(*) AS n, quantile_cont(polarity, 0.25) AS q1,
               quantile_cont(polarity, 0.5) AS median, quantile_cont(polarity, 0.75) AS q3
        FROM v GROUP BY sentiment)
""" + _BOX_TAIL

_HAZEN = """
, r AS (SELECT sentiment, polarity, row_number() OVER (PARTITION BY sentiment ORDER BY polarity) AS k,
               count(*) OVER (PARTITION BY sentiment) AS n FROM v)
, h AS (SELECT DISTINCT sentiment, n,
               least(greatest(n * 0.25 + 0.5, 1), n) AS h1, least(greatest(n * 0.5 + 0.5, 1), n) AS h2,
               least(greatest(n * 0.75 + 0.5, 1), n) AS h3 FROM r)
, q AS (SELECT h.sentiment, h.n,
  max(r.polarity) FILTER (WHERE r.k = floor(h1)) + (h1 - floor(h1)) *
    (coalesce(max(r.polarity) FILTER (WHERE r.k = floor(h1) + 1), max(r.polarity) FILTER (WHERE r.k = floor(h1)))
     - max(r.polarity) FILTER (WHERE r.k = floor(h1))) AS q1,
  max(r.polarity) FILTER (WHERE r.k = floor(h2)) + (h2 - floor(h2)) *
    (coalesce(max(r.polarity) FILTER (WHERE r.k = floor(h2) + 1), max(r.polarity) FILTER (WHERE r.k = floor(h2)))
     - max(r.polarity) FILTER (WHERE r.k = floor(h2))) AS median,
  max(r.polarity) FILTER (WHERE r.k = floor(h3)) + (h3 - floor(h3)) *
    (coalesce(max(r.polarity) FILTER (WHERE r.k = floor(h3) + 1), max(r.polarity) FILTER (WHERE r.k = floor(h3)))
     - max(r.polarity) FILTER (WHERE r.k = floor(h3))) AS q3
  FROM h JOIN r ON r.sentiment = h.sentiment GROUP BY h.sentiment, h.n, h1, h2, h3)
"""

POLARITY_BOX_HAZEN_SQL = _BOX_VALUES + _HAZEN + _BOX_TAIL


def _outliers_sql(box_sql: str) -> str:
    return f"""
WITH box AS ({box_sql})
SELECT p._id, p.sentiment, p.tweet_id, p.polarity
FROM post_store p JOIN box ON p.sentiment = box.sentiment
WHERE p.polarity IS NOT NULL AND NOT isnan(p.polarity)
  AND (p.polarity < box.lower_whisker OR p.polarity > box.upper_whisker)
"""


POLARITY_OUTLIERS_SQL = _outliers_sql(POLARITY_BOX_SQL)
POLARITY_OUTLIERS_HAZEN_SQL = _outliers_sql(POLARITY_BOX_HAZEN_SQL)

DESCRIBE_BY_SENTIMENT_SQL = """
WITH v AS (
  SELECT sentiment, 'user_follower' AS metric, CAST(user_follower AS DOUBLE) AS value FROM post_store
  UNION ALL SELECT sentiment, 'user_following', CAST(user_following AS DOUBLE) FROM post_store
  UNION ALL SELECT sentiment, 'user_tweet_count', CAST(user_tweet_count AS DOUBLE) FROM post_store
  UNION ALL SELECT sentiment, 'polarity', polarity FROM post_store
), u AS (SELECT * FROM v WHERE sentiment IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
frame AS (SELECT DISTINCT p.sentiment, m.metric FROM post_store p,
          (VALUES ('user_follower'), ('user_following'), ('user_tweet_count'), ('polarity')) m(metric)
          WHERE p.sentiment IS NOT NULL),
s AS (SELECT sentiment, metric, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std,
             min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
             quantile_cont(value, 0.75) AS p75, max(value) AS max FROM u GROUP BY sentiment, metric)
SELECT f.sentiment, f.metric, coalesce(s.count, 0) AS count, s.mean, s.std, s.min, s.p25, s.p50, s.p75, s.max
FROM frame f LEFT JOIN s ON s.sentiment = f.sentiment AND s.metric = f.metric
"""

LOAD_DASHBOARD_SNAPSHOT_SQL = """
SELECT coalesce(_id, 'None') AS _id, user_id, created_at, coalesce(text, 'None') AS text, tweet_id, user_loc,
       user_name, user_alias, user_follower, user_following, user_tweet_count,
       coalesce(processed_text, 'None') AS processed_text, CAST(polarity AS DOUBLE) AS polarity, sentiment
FROM post_store
"""

LATEST_POSTS_SQL = """
SELECT row_number() OVER (ORDER BY _id DESC) AS rank, _id, user_name, text, polarity, sentiment, created_at
FROM post_store
"""

NEWEST_POSTS_SQL = f"SELECT * FROM ({LATEST_POSTS_SQL}) WHERE rank <= 100"

POLARITY_TIMELINE_SQL = """
SELECT row_number() OVER (ORDER BY created_at ASC NULLS LAST, tweet_id ASC NULLS LAST, _id ASC) AS position,
       _id, created_at, polarity
FROM post_store
"""

HOURLY_POLARITY_SQL = """
WITH t AS (SELECT TRY_CAST(created_at AS TIMESTAMPTZ) AS ts, polarity, sentiment FROM post_store)
SELECT date_trunc('hour', ts) AS hour, count(*) AS n,
       avg(polarity) FILTER (WHERE polarity IS NOT NULL AND NOT isnan(polarity)) AS mean_polarity,
       count(*) FILTER (WHERE sentiment = 'Negative') AS n_negative,
       count(*) FILTER (WHERE sentiment = 'Neutral') AS n_neutral,
       count(*) FILTER (WHERE sentiment = 'Positive') AS n_positive
FROM t WHERE ts IS NOT NULL GROUP BY 1
"""

DEDUPE_STORE_DOCUMENTS_SQL = """
SELECT min(_id) AS _id, user_id, created_at, text, tweet_id, user_loc, user_name, user_alias, user_follower,
       user_following, user_tweet_count, processed_text, polarity, sentiment
FROM post_store
GROUP BY ALL
"""

COMPACT_SCORED_FILES_SQL = "SELECT * FROM post_store"

AUTHOR_SENTIMENT_SQL = """
SELECT user_id,
       arg_max(user_alias, (_id, user_alias)) FILTER (WHERE user_alias IS NOT NULL AND _id IS NOT NULL) AS user_alias,
       count(*) AS n_posts,
       count(*) FILTER (WHERE sentiment = 'Negative') AS n_negative,
       count(*) FILTER (WHERE sentiment = 'Neutral') AS n_neutral,
       count(*) FILTER (WHERE sentiment = 'Positive') AS n_positive,
       avg(polarity) FILTER (WHERE polarity IS NOT NULL AND NOT isnan(polarity)) AS mean_polarity
FROM post_store WHERE user_id IS NOT NULL GROUP BY user_id
"""

KEYWORD_SENTIMENT_SQL = """
WITH clauses AS (
  SELECT clause_id, string_agg(term, ' ' ORDER BY term) AS clause, list(lower(term)) AS terms
  FROM (SELECT DISTINCT clause_id, term FROM track_rules WHERE rule_id = 1 AND kind = 'word') GROUP BY clause_id
), words AS (
  SELECT sentiment, polarity, regexp_split_to_array(lower(text), '[^\\p{L}\\p{N}_]+') AS w
  FROM post_store WHERE text IS NOT NULL
), hits AS (
  SELECT c.clause, p.sentiment, p.polarity FROM words p JOIN clauses c ON list_has_all(p.w, c.terms)
)
SELECT clause, count(*) AS n_posts,
       count(*) FILTER (WHERE sentiment = 'Negative') AS n_negative,
       count(*) FILTER (WHERE sentiment = 'Neutral') AS n_neutral,
       count(*) FILTER (WHERE sentiment = 'Positive') AS n_positive,
       avg(polarity) FILTER (WHERE polarity IS NOT NULL AND NOT isnan(polarity)) AS mean_polarity
FROM hits GROUP BY clause
"""
