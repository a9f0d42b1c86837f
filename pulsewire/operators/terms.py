"""Word frequencies of the stored cleaned text: the numbers behind the word cloud.

Tokens are extracted per document with native array functions and exploded;
counting is an ordinary ``groupBy`` with map-side partial aggregation, so a
very common word is combined on every executor before any shuffle. Text is
never concatenated across documents, so word pairs never span two posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewire.functions.lookup import WordSet
from pulsewire.functions.text import drop_stop_words, term_tokens
from pulsewire.operators.ranking import top_k_ranked
from pulsewire.session import checkpoint_dir


def load_stop_words(table: DataFrame, column: str = "word") -> WordSet:
    """Read a stop-word table (lower-cased); its size follows the language, not the posts."""
    words = table.select(F.lower(F.col(column)).alias("w")).where(F.col("w").isNotNull()).distinct()
    return WordSet([r["w"] for r in words.collect()], table.sparkSession)


def tokenize_terms(store: DataFrame, stop_words: WordSet | list[str], text: str = "processed_text") -> DataFrame:
    """_id and the document's counting tokens, in text order, case kept."""
    return store.select("_id", drop_stop_words(term_tokens(F.col(text)), stop_words).alias("terms"))


def _tokens(store: DataFrame, stop_words: WordSet | list[str], text: str) -> DataFrame:
    return store.select(F.explode(drop_stop_words(term_tokens(F.col(text)), stop_words)).alias("token"))


def term_counts(store: DataFrame, stop_words: WordSet | list[str], text: str = "processed_text") -> DataFrame:
    """(term, n): occurrences of each lower-cased token over all documents."""
    return _tokens(store, stop_words, text).groupBy(F.lower("token").alias("term")).agg(
        F.count(F.lit(1)).alias("n"))


def folded_terms(store: DataFrame, stop_words: WordSet | list[str], text: str = "processed_text") -> DataFrame:
    """Counts with case variants and simple plurals merged under the commonest spelling.

    Forms (lower-cased tokens) take their commonest spelling, ties to the
    smallest string. A form ending in 's' but not 'ss' merges into its
    singular when that form also occurs; a singular never ends in 's' itself,
    so merges do not chain.
    """
    spellings = _tokens(store, stop_words, text).groupBy("token").agg(F.count(F.lit(1)).alias("c"))
    forms = spellings.groupBy(F.lower("token").alias("form")).agg(
        F.sum("c").alias("n"),
        F.min_by("token", F.struct((-F.col("c")).alias("neg"), F.col("token").alias("tok"))).alias("spelling"),
    )
    plural = F.col("form").endswith("s") & ~F.col("form").endswith("ss")
    candidates = forms.withColumn(
        "__single", F.when(plural, F.expr("substring(form, 1, char_length(form) - 1)")))
    present = forms.select(F.col("form").alias("__single"), F.lit(True).alias("__has_single"))
    targeted = candidates.join(present, "__single", "left").withColumn(
        "__target", F.when(F.col("__has_single"), F.col("__single")).otherwise(F.col("form")))
    merged = targeted.groupBy("__target").agg(
        F.sum("n").alias("n"),
        F.max(F.when(F.col("form") == F.col("__target"), F.col("spelling"))).alias("term"),
    )
    return merged.select("term", F.col("n").cast("bigint").alias("n"))


def _log_likelihood(k: Column, m: Column, x: Column) -> Column:
    floor = F.lit(1e-10)
    return k * F.log(F.greatest(x, floor)) + (m - k) * F.log(F.greatest(F.lit(1.0) - x, floor))


def word_and_pair_counts(store: DataFrame, stop_words: WordSet | list[str], text: str = "processed_text") -> DataFrame:
    """(w1, w2, n) from one pass: word counts (w2 null) and adjacent-pair counts.

    Words are lower-cased counting tokens without stop words. Pairs are
    neighbours within one document taken before stop words are removed;
    pairs holding a stop word are dropped. One explode and one aggregation
    serve both counts, so the text is tokenised once.
    """
    stop = stop_words if isinstance(stop_words, WordSet) else WordSet(stop_words)

    def is_stop(w: Column) -> Column:
        return stop.contains(w) if len(stop) else F.lit(False)

    lowered = store.select(F.transform(term_tokens(F.col(text)), F.lower).alias("t"))
    # zip_with pads the last pair with a null second word; those are dropped.
    pairs = F.filter(
        F.zip_with("t", F.slice("t", 2, F.size("t")), lambda a, b: F.struct(a.alias("w1"), b.alias("w2"))),
        lambda x: x.getField("w2").isNotNull() & ~is_stop(x.getField("w1")) & ~is_stop(x.getField("w2")))
    words = F.transform(F.filter("t", lambda w: ~is_stop(w)),
                        lambda w: F.struct(w.alias("w1"), F.lit(None).cast("string").alias("w2")))
    emitted = lowered.select(F.explode(F.concat(words, pairs)).alias("x"))
    return emitted.select("x.w1", "x.w2", F.col("x.w2").isNull().alias("__word")).groupBy("w1", "w2", "__word").agg(
        F.count(F.lit(1)).alias("n"))


def _scored_pairs(counts: DataFrame, threshold: float) -> DataFrame:
    words = counts.where(F.col("__word")).select("w1", "n")
    pairs = counts.where(~F.col("__word")).select("w1", "w2", F.col("n").alias("c12"))
    total = words.select(F.sum("n")).scalar()
    joined = (
        pairs.join(words.select("w1", F.col("n").alias("c1")), "w1")
        .join(words.select(F.col("w1").alias("w2"), F.col("n").alias("c2")), "w2")
    )
    k, c1, c2 = F.col("c12").cast("double"), F.col("c1").cast("double"), F.col("c2").cast("double")
    n = total.cast("double")
    p, p1, p2 = c2 / n, k / c1, (c2 - k) / (n - c1)
    ratio = F.lit(-2.0) * (
        _log_likelihood(k, c1, p) + _log_likelihood(c2 - k, n - c1, p)
        - _log_likelihood(k, c1, p1) - _log_likelihood(c2 - k, n - c1, p2)
    )
    score = F.when((n <= c1) | (n <= c2), F.lit(0.0)).otherwise(ratio)
    return joined.select("w1", "w2", F.col("c12").cast("bigint").alias("n"), score.alias("score")).where(
        F.col("score") > threshold)


def collocations(store: DataFrame, stop_words: WordSet | list[str], threshold: float = 30.0,
                 text: str = "processed_text") -> DataFrame:
    """Adjacent word pairs whose log-likelihood ratio score exceeds ``threshold``.

    The ratio test is that of Dunning (1993) on the pair count c12, the word
    counts c1 and c2 and the corpus size N. The counts come from one pass
    (``word_and_pair_counts``), checkpointed because they are read several
    times.
    """
    checkpoint_dir(store.sparkSession)
    counts = word_and_pair_counts(store, stop_words, text).checkpoint(eager=True)
    return _scored_pairs(counts, threshold)


def top_terms(store: DataFrame, stop_words: WordSet | list[str], k: int = 200, threshold: float = 30.0,
              text: str = "processed_text") -> DataFrame:
    """The ``k`` commonest words and phrases, weighted by count over the top count.

    Each collocation becomes the term 'w1 w2' and takes its count away from
    both of its words; words left with no count are dropped.
    """
    checkpoint_dir(store.sparkSession)
    counts = word_and_pair_counts(store, stop_words, text).checkpoint(eager=True)
    words = counts.where(F.col("__word")).select(F.col("w1").alias("term"), "n")
    phrases = _scored_pairs(counts, threshold).checkpoint(eager=True)
    taken = phrases.select(F.explode(F.array("w1", "w2")).alias("term"), "n").groupBy("term").agg(
        F.sum("n").alias("__taken"))
    left = words.join(taken, "term", "left").select(
        "term", (F.col("n") - F.coalesce(F.col("__taken"), F.lit(0))).alias("n")).where(F.col("n") > 0)
    candidates = left.unionByName(phrases.select(F.concat_ws(" ", "w1", "w2").alias("term"), "n"))
    top = top_k_ranked(candidates, [F.col("n").desc(), F.col("term").asc()], k, "rank")
    # At most k rows: the window over all of them is small.
    best = F.max("n").over(Window.partitionBy())
    return top.select("term", F.col("n").cast("bigint").alias("n"),
                      (F.col("n") / best).alias("weight"), F.col("rank").cast("int").alias("rank"))


def top_terms_approx(store: DataFrame, stop_words: WordSet | list[str], k: int = 200, tracked: int = 10_000,
                     text: str = "processed_text") -> DataFrame:
    """Approximate heavy hitters: at most ``k`` words with their estimated counts.

    Spark's frequent-items sketch tracks up to ``tracked`` words on each
    executor and merges the sketches, so the vocabulary is never shuffled.
    With 10,000 words, estimates are within 0.03 % of the number of tokens.
    """
    tokens = _tokens(store, stop_words, text).select(F.lower("token").alias("term"))
    top = tokens.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top").alias("term", "n"))


# SQL stating each result (DuckDB, tables as views under their names).

def _term_counts_sql() -> str:
    from pulsewire.functions.text import term_tokens_sql

    return f"""
WITH t AS (SELECT unnest({term_tokens_sql('processed_text')}) AS tok FROM post_store)
SELECT lower(tok) AS term, count(*) AS n FROM t
WHERE lower(tok) NOT IN (SELECT lower(word) FROM stop_words) GROUP BY 1
"""


TERM_COUNTS_SQL = _term_counts_sql()


def _tokenize_terms_sql() -> str:
    from pulsewire.functions.text import term_tokens_sql

    return f"""
WITH s AS (SELECT coalesce(list(DISTINCT lower(word)) FILTER (WHERE word IS NOT NULL), []) AS sw FROM stop_words)
SELECT _id, list_filter({term_tokens_sql('processed_text')}, lambda t: NOT list_contains(s.sw, lower(t))) AS terms
FROM post_store, s
"""


TOKENIZE_TERMS_SQL = _tokenize_terms_sql()

FOLDED_TERMS_SQL = f"""
WITH tok AS (SELECT unnest(terms) AS token FROM ({TOKENIZE_TERMS_SQL})),
spelled AS (SELECT token, count(*) AS c FROM tok GROUP BY token),
forms AS (
  SELECT lower(token) AS form, sum(c) OVER (PARTITION BY lower(token)) AS n, token AS spelling FROM spelled
  QUALIFY row_number() OVER (PARTITION BY lower(token) ORDER BY c DESC, token) = 1),
targeted AS (
  SELECT f.*, CASE WHEN f.form LIKE '%s' AND f.form NOT LIKE '%ss'
                    AND left(f.form, length(f.form) - 1) IN (SELECT form FROM forms)
               THEN left(f.form, length(f.form) - 1) ELSE f.form END AS target
  FROM forms f)
SELECT max(spelling) FILTER (WHERE form = target) AS term, sum(n) AS n FROM targeted GROUP BY target
"""


def _collocations_sql(threshold: float = 30.0) -> str:
    from pulsewire.functions.text import term_tokens_sql

    def ll(k: str, m: str, x: str) -> str:
        return f"({k} * ln(greatest({x}, 1e-10)) + ({m} - {k}) * ln(greatest(1 - {x}, 1e-10)))"

    k, c1, c2, n = "c12::DOUBLE", "c1::DOUBLE", "c2::DOUBLE", "total::DOUBLE"
    p, p1, p2 = f"({c2} / {n})", f"({k} / {c1})", f"(({c2} - {k}) / ({n} - {c1}))"
    ratio = (f"-2.0 * ({ll(k, c1, p)} + {ll(f'({c2} - {k})', f'({n} - {c1})', p)}"
             f" - {ll(k, c1, p1)} - {ll(f'({c2} - {k})', f'({n} - {c1})', p2)})")
    return f"""
WITH sw AS (SELECT DISTINCT lower(word) AS w FROM stop_words WHERE word IS NOT NULL),
docs AS (SELECT list_transform({term_tokens_sql('processed_text')}, lambda x: lower(x)) AS t FROM post_store),
idx AS (SELECT t, unnest(range(1, len(t))) AS i FROM docs),
pairs AS (SELECT t[i] AS w1, t[i + 1] AS w2, count(*) AS c12 FROM idx
          WHERE t[i] NOT IN (SELECT w FROM sw) AND t[i + 1] NOT IN (SELECT w FROM sw) GROUP BY 1, 2),
words AS ({TERM_COUNTS_SQL}),
total AS (SELECT sum(n) AS total FROM words),
joined AS (SELECT pairs.*, a.n AS c1, b.n AS c2, total.total FROM pairs
           JOIN words a ON a.term = pairs.w1 JOIN words b ON b.term = pairs.w2 CROSS JOIN total),
scored AS (SELECT w1, w2, c12 AS n,
                  CASE WHEN total <= c1 OR total <= c2 THEN 0.0 ELSE {ratio} END AS score FROM joined)
SELECT w1, w2, n, score FROM scored WHERE score > {threshold}
"""


COLLOCATIONS_SQL = _collocations_sql()

TOP_TERMS_SQL = f"""
WITH phrases AS ({COLLOCATIONS_SQL}),
taken AS (SELECT term, sum(n) AS taken FROM (SELECT w1 AS term, n FROM phrases UNION ALL SELECT w2, n FROM phrases)
          GROUP BY term),
words AS (SELECT w.term, w.n - coalesce(t.taken, 0) AS n FROM ({TERM_COUNTS_SQL}) w LEFT JOIN taken t USING (term)),
terms AS (SELECT term, n FROM words WHERE n > 0 UNION ALL SELECT w1 || ' ' || w2, n FROM phrases),
ranked AS (SELECT term, n, row_number() OVER (ORDER BY n DESC, term) AS rank FROM terms)
SELECT term, n, n / max(n) OVER () AS weight, rank::INTEGER AS rank FROM ranked WHERE rank <= 200
"""
