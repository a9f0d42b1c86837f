"""Author lookups: expand a post's author id to profile fields.

Two lookups are offered: the author's latest known profile (an ordinary
many-to-one equi-join), and the profile as it stood when the post was created
(an as-of join). Spark has no as-of join operator, so it is composed from a
union of posts and snapshots and a ``last(..., ignorenulls)`` window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewire.functions.parsing import utc_instant
from pulsewire.operators.messages import DECODE_MESSAGES_SQL
from pulsewire.session import saved

PROFILE_COLUMNS = ["user_id", "fetched_at", "name", "username", "location",
                   "followers_count", "following_count", "tweet_count", "description"]
# Profile field -> post column it fills.
PROFILE_TO_POST = {
    "name": "user_name",
    "username": "user_alias",
    "location": "user_loc",
    "followers_count": "user_follower",
    "following_count": "user_following",
    "tweet_count": "user_tweet_count",
}


def latest_profiles(snapshots: DataFrame) -> DataFrame:
    """The snapshot with the greatest fetched_at of every account.

    ``max_by`` aggregates partially on every executor, so an account with
    many snapshots is reduced before the shuffle. Every column of
    ``snapshots`` is carried, so a caller that selects only the fields it
    needs keeps the others out of the scan.
    """
    fields = [c for c in snapshots.columns if c != "user_id"]
    latest = snapshots.groupBy("user_id").agg(F.max_by(F.struct(*fields), F.col("fetched_at")).alias("p"))
    return latest.select("user_id", *[F.col("p").getField(c).alias(c) for c in fields])


def _profile_fields(profile: Column | None) -> list[Column]:
    if profile is None:
        return [F.col(k).alias(v) for k, v in PROFILE_TO_POST.items()]
    return [profile.getField(k).alias(v) for k, v in PROFILE_TO_POST.items()]


def attach_latest_authors(posts: DataFrame, latest: DataFrame) -> DataFrame:
    """Each post with its author's latest profile; unmatched posts keep their row.

    The join strategy is Catalyst's: a broadcast when the profile table is
    measured small, else a sort-merge join that adaptive execution splits when
    one author holds many posts.
    """
    lookup = latest.select("user_id", F.lit(True).alias("__hit"), *PROFILE_TO_POST.keys())
    joined = posts.join(lookup, "user_id", "left")
    return joined.select(
        "partition", "offset", "user_id", "tweet_id",
        F.coalesce(F.col("__hit"), F.lit(False)).alias("has_profile"),
        *_profile_fields(None),
    )


def attach_authors(posts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each post with its author's profile as it stood when the post was created.

    The profile is the snapshot of the same user_id with the greatest
    fetched_at not later than created_at (read as an ISO-8601 instant, UTC if
    it names no zone). Posts without user_id or a readable created_at, or with
    no snapshot that early, get has_profile false.

    Plan: posts and snapshots are cut into hours. Within each (author, hour) a
    window over the union carries the latest snapshot forward to each post, so
    no author's whole history is ever one group. A post whose hour holds no
    earlier snapshot takes the last snapshot of the author's earlier hours,
    found by a second window over one row per (author, hour).
    """
    hour = lambda ts: F.floor(F.unix_seconds(ts) / 3600)
    profile = F.struct(*[F.col(c) for c in ["fetched_at", *PROFILE_TO_POST.keys()]])
    snaps = snapshots.where(F.col("user_id").isNotNull() & F.col("fetched_at").isNotNull()).select(
        F.col("user_id").alias("__key"), F.col("fetched_at").alias("__ts"), profile.alias("__profile"))
    snaps = snaps.withColumn("__hour", hour(F.col("__ts")))
    profile_type = snaps.schema["__profile"].dataType

    # Posts that cannot match have no key, and "hours" before all others that spread them.
    keyed = posts.select("partition", "offset", "user_id", "tweet_id", "created_at", utc_instant(F.col("created_at")).alias("__ts"))
    keyed = keyed.withColumn("__key", F.when(F.col("__ts").isNotNull(), F.col("user_id")))
    apart = F.lit(-(1 << 40)) - F.pmod(F.xxhash64("partition", "offset"), F.lit(1 << 20))
    keyed = saved(keyed.withColumn("__hour", F.when(F.col("__key").isNotNull(), hour(F.col("__ts"))).otherwise(apart)), "keyed_posts")

    rows = keyed.withColumns({"__kind": F.lit(1), "__profile": F.lit(None).cast(profile_type)}).unionByName(
        snaps.withColumn("__kind", F.lit(0)), allowMissingColumns=True)
    within = Window.partitionBy("__key", "__hour").orderBy("__ts", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    in_hour = rows.withColumn("__found", F.last("__profile", ignorenulls=True).over(within)).where(F.col("__kind") == 1)

    last_of_hour = snaps.groupBy("__key", "__hour").agg(F.max_by("__profile", "__ts").alias("__profile")).withColumn("__kind", F.lit(1))
    wanted = keyed.where(F.col("__key").isNotNull()).select("__key", "__hour").distinct().select(
        "__key", "__hour", F.lit(None).cast(profile_type).alias("__profile"), F.lit(0).alias("__kind"))
    earlier = Window.partitionBy("__key").orderBy("__hour", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    carry = wanted.unionByName(last_of_hour).withColumn(
        "__carry", F.last("__profile", ignorenulls=True).over(earlier)).where(F.col("__kind") == 0).select("__key", "__hour", "__carry")

    resolved = in_hour.join(carry, ["__key", "__hour"], "left").withColumn("__p", F.coalesce(F.col("__found"), F.col("__carry")))
    return resolved.select(
        "partition", "offset", "user_id", "tweet_id", "created_at",
        F.col("__p").isNotNull().alias("has_profile"), *_profile_fields(F.col("__p")),
    )


# SQL stating each result (DuckDB, tables as views under their names). Ties on
# fetched_at between different snapshots are left open by these lookups.

LATEST_PROFILES_SQL = f"""
SELECT {", ".join(PROFILE_COLUMNS)} FROM (SELECT DISTINCT * FROM profile_snapshots)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC) = 1
"""

_PROFILE_SELECT_SQL = ", ".join(f"p.{k} AS {v}" for k, v in PROFILE_TO_POST.items())

ATTACH_LATEST_AUTHORS_SQL = f"""
SELECT m.partition, m."offset", m.user_id, m.tweet_id, p.user_id IS NOT NULL AS has_profile, {_PROFILE_SELECT_SQL}
FROM ({DECODE_MESSAGES_SQL}) m LEFT JOIN ({LATEST_PROFILES_SQL}) p ON m.user_id = p.user_id
"""

ATTACH_AUTHORS_SQL = f"""
WITH m AS (SELECT *, TRY_CAST(created_at AS TIMESTAMPTZ) AS ts FROM ({DECODE_MESSAGES_SQL})),
s AS (SELECT * FROM profile_snapshots WHERE user_id IS NOT NULL AND fetched_at IS NOT NULL),
hit AS (
  SELECT m.partition, m."offset", s.*
  FROM m JOIN s ON s.user_id = m.user_id AND s.fetched_at <= m.ts
  QUALIFY row_number() OVER (PARTITION BY m.partition, m."offset" ORDER BY s.fetched_at DESC) = 1)
SELECT m.partition, m."offset", m.user_id, m.tweet_id, m.created_at, p.user_id IS NOT NULL AS has_profile,
       {_PROFILE_SELECT_SQL}
FROM m LEFT JOIN hit p ON m.partition = p.partition AND m."offset" = p."offset"
"""
