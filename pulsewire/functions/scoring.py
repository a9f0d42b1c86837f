"""Lexicon-based polarity scoring, sentiment labels and account-size buckets.

The scorer follows the rule-based approach of Hutto and Gilbert (ICWSM 2014):
per-token valence from a lexicon, boosted for capitals and degree modifiers,
flipped by negators, reweighted around 'but', summed, boosted for '!', and
squashed into [-1, 1]. It is written with Spark's higher-order array
functions, so a post is scored inside the JVM without a Python round trip.

The lexicon is a table. It is looked up through a small hash table built from
Spark expressions: the token's ``xxhash64`` picks one of many little literal
maps, so a lookup costs a hash and a few comparisons however large the
lexicon is.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.functions.lookup import ENTRIES_PER_BUCKET, bucket_of
from pulsewire.functions.text import WS, _duck

# Scorer constants (configurable defaults of the rule-based method).
CAPS_BOOST = 0.733
NEGATION_FACTOR = -0.74
MODIFIER_DECAY = (1.0, 0.95, 0.9)
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
NORMALIZER_ALPHA = 15.0
CONTRAST_WORD = "but"

# Label thresholds on polarity.
NEGATIVE_AT_OR_BELOW = -0.05
POSITIVE_AT_OR_ABOVE = 0.05
# Account-size thresholds on follower counts.
SMALL_BELOW = 100
MEDIUM_BELOW = 1000

# ASCII punctuation trimmed from both ends of a scoring token.
_ASCII_PUNCT = r"\x{21}-\x{2f}\x{3a}-\x{40}\x{5b}-\x{60}\x{7b}-\x{7e}"
_EDGE_PUNCT = rf"^[{_ASCII_PUNCT}]+|[{_ASCII_PUNCT}]+$"

# Built lookup columns, one per lexicon object.
_TABLES: dict[int, tuple] = {}
_TABLE_TYPE = "array<map<string, struct<kind: string, weight: double>>>"


@dataclass(frozen=True)
class Lexicon:
    """A lexicon held as literal lookup buckets: token -> (kind, weight)."""

    buckets: tuple[tuple[tuple[str, str, float | None], ...], ...]
    size: int = 0

    @staticmethod
    def from_table(table: DataFrame) -> Lexicon:
        """Read a (token, kind, weight) table; its size follows the language, not the posts.

        Bucket numbers are computed by Spark with the same hash the lookup
        uses, so no hash function is reimplemented here.
        """
        # Tokens are matched after lower-casing on both sides; an entry
        # without a weight weighs nothing.
        entries = table.select(F.lower("token").alias("token"), "kind", "weight").where(
            F.col("token").isNotNull() & F.col("kind").isNotNull()
        )
        # The entries come with Spark's hash of each token; pmod of that hash is the lookup's bucket.
        rows = entries.select("token", "kind", "weight", F.xxhash64("token").alias("h")).collect()
        n = len(rows)
        n_buckets = max(1, math.ceil(n / ENTRIES_PER_BUCKET))
        grouped: list[list[tuple[str, str, float | None]]] = [[] for _ in range(n_buckets)]
        seen: set[str] = set()
        for r in sorted(rows, key=lambda r: (r["token"], r["kind"])):
            if r["token"] not in seen:
                seen.add(r["token"])
                grouped[r["h"] % n_buckets].append((r["token"], r["kind"], r["weight"]))
        return Lexicon(tuple(tuple(g) for g in grouped), n)

    @property
    def n_buckets(self) -> int:
        return len(self.buckets)

    def _table(self) -> Column:
        """The buckets as one literal array of maps.

        The table travels as a single JSON string literal; ``from_json`` of a
        literal is folded into a constant once by the optimizer.
        """
        buckets = [{token: {"kind": kind, "weight": _json_double(weight)} for token, kind, weight in bucket}
                   for bucket in self.buckets]
        return F.from_json(F.lit(json.dumps(buckets, ensure_ascii=False)), _TABLE_TYPE)

    def lookup(self, token: Column) -> Column:
        """struct<kind, weight> of a (lower-case) token, or null."""
        table = _TABLES.get(id(self))
        if table is None or table[0] is not self:
            table = (self, self._table())
            _TABLES[id(self)] = table
        bucket = F.element_at(table[1], bucket_of(token, self.n_buckets) + 1)
        return F.try_element_at(bucket, token)


def _json_double(value: float | None) -> float | None:
    if value is None or math.isnan(value):
        return None
    return float(value)


def scoring_tokens(text: Column) -> Column:
    """Split on white space, trim ASCII punctuation from both ends, drop empties."""
    parts = F.split(text, f"[{WS}]+")
    trimmed = F.transform(parts, lambda t: F.regexp_replace(t, _EDGE_PUNCT, ""))
    return F.filter(trimmed, lambda t: t != "")


def add_valence_hits(df: DataFrame, text: str, lexicon: Lexicon, out: str) -> DataFrame:
    """Add ``out``: for each valence word of column ``text``, its token, weight, boost and factor.

    The word's valence is (weight + boost in the weight's direction) * factor.
    Boosts come from capitals and degree modifiers, factors from negators and
    from the side of 'but'. Token and lexicon-entry arrays are staged as columns
    so that each is computed once per row; the rule runs for valence words only.
    """
    names = ["__pw_tokens", "__pw_lowered", "__pw_entries", "__pw_but", "__pw_has_lower"]
    tokens, lowered, entries, but_at, has_lower = map(F.col, names)
    staged = df.withColumn(names[0], scoring_tokens(F.col(text)))
    staged = staged.withColumn(names[1], F.transform(tokens, F.lower))
    staged = staged.withColumns({
        names[2]: F.transform(lowered, lexicon.lookup),
        names[3]: F.array_position(lowered, CONTRAST_WORD) - 1,  # 0-based index of the first 'but', or -1
        names[4]: F.col(text).rlike(r"\p{Ll}"),
    })

    def hit(i: Column) -> Column:
        token = F.get(tokens, i)
        boost = F.when(token.rlike(r"\p{L}") & ~token.rlike(r"\p{Ll}") & has_lower, F.lit(CAPS_BOOST)).otherwise(F.lit(0.0))
        negators = F.lit(0)
        for back, decay in zip((1, 2, 3), MODIFIER_DECAY):
            before = F.get(entries, i - back)
            boost = boost + F.when(before["kind"] == "modifier", F.coalesce(before["weight"], F.lit(0.0)) * decay).otherwise(F.lit(0.0))
            negators = negators + F.when(before["kind"] == "negator", 1).otherwise(0)
        contrast = F.when((but_at < 0) | (i == but_at), F.lit(1.0)).when(i < but_at, F.lit(BUT_BEFORE)).otherwise(F.lit(BUT_AFTER))
        return F.struct(F.get(lowered, i).alias("token"), F.get(entries, i)["weight"].alias("weight"), boost.alias("boost"),
                        (F.pow(F.lit(NEGATION_FACTOR), negators) * contrast).alias("factor"))

    places = F.filter(F.transform(entries, lambda e, i: F.when((e["kind"] == "valence") & (e["weight"] != 0), i)), lambda i: i.isNotNull())
    return staged.withColumn(out, F.transform(places, hit)).drop(*names)


def compound(total: Column, text: Column) -> Column:
    """The sum of valences of ``text``, strengthened by its exclamation marks and squashed into [-1, 1]."""
    bangs = F.least(F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))), F.lit(MAX_EXCLAMATIONS))
    boosted = total + F.signum(total) * bangs * EXCLAMATION_BOOST
    return boosted / F.sqrt(boosted * boosted + F.lit(NORMALIZER_ALPHA))


def add_polarity(df: DataFrame, text: str, lexicon: Lexicon, out: str = "polarity") -> DataFrame:
    """Add the compound polarity in [-1, 1] of column ``text`` as a 32-bit float.

    Null text gives null; a text without lexicon hits scores 0.
    """
    valence = lambda sum_, x: sum_ + (x["weight"] + F.signum(x["weight"]) * x["boost"]) * x["factor"]
    staged = add_valence_hits(df, text, lexicon, "__pw_hits")
    staged = staged.withColumn("__pw_total", F.round(F.aggregate("__pw_hits", F.lit(0.0), valence), 9))
    return staged.withColumn(out, F.round(compound(F.col("__pw_total"), F.col(text)), 4).cast("float")).drop("__pw_hits", "__pw_total")


def sentiment_label(polarity: Column | str) -> Column:
    """'Negative' at or below -0.05, 'Neutral' strictly inside ±0.05, else 'Positive'.

    NaN is 'Positive'; null stays null.
    """
    p = F.col(polarity) if isinstance(polarity, str) else polarity
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p <= NEGATIVE_AT_OR_BELOW, F.lit("Negative"))
            .when(p < POSITIVE_AT_OR_ABOVE, F.lit("Neutral"))
            .otherwise(F.lit("Positive")))


def account_size(followers: Column | str) -> Column:
    """'small' below 100 followers, 'medium' below 1000, else 'big' (null included)."""
    f = F.col(followers) if isinstance(followers, str) else followers
    return (F.when(f < SMALL_BELOW, F.lit("small"))
            .when(f < MEDIUM_BELOW, F.lit("medium"))
            .otherwise(F.lit("big")))


# SQL stating the scorer's result (DuckDB, the lexicon table as a view).

def polarity_sql(source_sql: str, text: str, out: str = "polarity") -> str:
    """Every row of ``source_sql`` with the polarity of column ``text`` added as ``out``.

    Tokens are unnested with their position and joined to the lexicon;
    neighbours are read with ``lag`` over each row's tokens.
    """
    def near(col: str, back: int) -> str:
        return f"lag({col}, {back}) OVER (PARTITION BY __rid ORDER BY __i)"

    modifiers = " + ".join(
        f"CASE WHEN {near('kind', b)} = 'modifier' THEN {near('weight', b)} * sign(weight) * {d} ELSE 0 END"
        for b, d in zip((1, 2, 3), MODIFIER_DECAY))
    negators = " + ".join(f"CASE WHEN {near('kind', b)} = 'negator' THEN 1 ELSE 0 END" for b in (1, 2, 3))
    shouting = (f"CASE WHEN regexp_matches(token, '\\p{{L}}') AND NOT regexp_matches(token, '\\p{{Ll}}') "
                f"AND has_lower THEN {CAPS_BOOST} * sign(weight) ELSE 0 END")
    contrast = (f"CASE WHEN but_at = 0 THEN 1.0 WHEN __i < but_at THEN {BUT_BEFORE} "
                f"WHEN __i > but_at THEN {BUT_AFTER} ELSE 1.0 END")
    punct = _duck(_EDGE_PUNCT)
    return f"""
WITH src AS (SELECT *, row_number() OVER () AS __rid FROM ({source_sql})),
lex AS (SELECT lower(token) AS tok, kind, coalesce(weight, 0.0) AS weight FROM lexicon
        WHERE token IS NOT NULL AND kind IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY lower(token) ORDER BY kind) = 1),
toks AS (SELECT __rid, regexp_matches({text}, '\\p{{Ll}}') AS has_lower,
                list_filter(list_transform(regexp_split_to_array({text}, '[{WS}]+'),
                                           lambda t: regexp_replace(t, '{punct}', '', 'g')),
                            lambda t: t <> '') AS tk
         FROM src WHERE {text} IS NOT NULL),
each AS (SELECT __rid, has_lower, coalesce(list_position(list_transform(tk, lambda t: lower(t)), '{CONTRAST_WORD}'), 0)
                AS but_at, unnest(tk) AS token, unnest(range(1, len(tk) + 1)) AS __i FROM toks),
hit AS (SELECT each.*, lex.kind, lex.weight FROM each LEFT JOIN lex ON lex.tok = lower(each.token)),
near AS (SELECT *, ({modifiers}) AS boost, ({negators}) AS negs FROM hit),
vals AS (SELECT __rid, CASE WHEN kind = 'valence' AND weight <> 0
                            THEN (weight + {shouting} + boost) * pow({NEGATION_FACTOR}, negs) * ({contrast})
                            ELSE 0 END AS v FROM near),
sums AS (SELECT __rid, round(sum(v), 9) AS s FROM vals GROUP BY __rid),
scored AS (
  SELECT src.__rid, CASE WHEN src.{text} IS NULL THEN NULL ELSE coalesce(sums.s, 0.0) + sign(coalesce(sums.s, 0.0))
         * least(length(src.{text}) - length(replace(src.{text}, '!', '')), {MAX_EXCLAMATIONS}) * {EXCLAMATION_BOOST}
         END AS b
  FROM src LEFT JOIN sums USING (__rid))
SELECT src.* EXCLUDE (__rid), CAST(round(b / sqrt(b * b + {NORMALIZER_ALPHA}), 4) AS FLOAT) AS {out}
FROM src JOIN scored USING (__rid)
"""


def sentiment_sql(polarity: str) -> str:
    """SQL of ``sentiment_label``."""
    return (f"CASE WHEN {polarity} IS NULL THEN NULL WHEN {polarity} <= {NEGATIVE_AT_OR_BELOW} THEN 'Negative' "
            f"WHEN {polarity} < {POSITIVE_AT_OR_ABOVE} THEN 'Neutral' ELSE 'Positive' END")
