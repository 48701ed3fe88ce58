"""Quality rules: counts of a text's surface, and how much its words look like trusted text.

Words and word pairs are hashed into ``BUCKETS``.  Two multinomials over the buckets, one of trusted
documents and one of the whole corpus, give each n-gram a log-likelihood ratio.  A document is judged
by its mean ratio against a fixed threshold, so the verdict is the same on every run.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm.storage import SPACE, WORD, read_table

BUCKETS = 16_384
#: Trusted documents are taken in the order of a hash, so many at most; their list is broadcast.
TRUSTED_ROWS = 20_000
#: Neutral n-grams added to each document's mean: a few odd words don't condemn a short text.
PRIOR_NGRAMS = 40
THRESHOLD = -0.07
MIN_WORDS, REPEAT_WINDOW, MAX_REPEAT_PERCENT = 10, 5, 20
SYMBOLS = r"[#*$%&|<>]"


def word_hashes(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("_words", F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
                                                 lambda w: F.xxhash64(w)))


def ngram_buckets(words: Column) -> Column:
    """The bucket of every word and of every pair of neighbours."""
    pairs = F.transform(words, lambda w, i: F.pmod(F.xxhash64(w, F.get(words, i + 1)), F.lit(BUCKETS)))
    return F.concat(F.transform(words, lambda w: F.pmod(w, F.lit(BUCKETS))), pairs)


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of each bucket's share in trusted documents to its share in the corpus.

    ``trusted`` holds the ids of trusted documents, ``TRUSTED_ROWS`` at most.  The trusted shares are
    smoothed towards the corpus, so without trusted documents every ratio is 0.
    """
    marked = (word_hashes(docs.select("doc_id", "text"))
              .join(F.broadcast(trusted.select("doc_id").distinct().withColumn("_trusted", F.lit(1))),
                    "doc_id", "left"))
    counts = (marked.select("_trusted", F.explode(ngram_buckets(F.col("_words"))).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count("_trusted").alias("good")).collect())
    total, good = sum(r["n"] for r in counts), sum(r["good"] for r in counts)
    ratios = [0.0] * BUCKETS
    for r in counts:
        share = r["n"] / total
        ratios[r["bucket"]] = math.log((r["good"] + BUCKETS * share) / (good + BUCKETS) / share)
    return ratios


def repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in windows of ``REPEAT_WINDOW`` words found twice or more in the text.

    Only texts in which a window repeats go through the sort that finds where.
    """
    k, words = REPEAT_WINDOW, F.col("_words")
    docs = docs.withColumn("_windows", F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (k - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, k)])))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, j: F.coalesce(x["h"] == F.get("_sorted", j)["h"], F.lit(False))
    docs = docs.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"])))
    covered = F.aggregate(F.transform("_starts", lambda i, j: F.least(F.lit(k), F.coalesce(
        F.get("_starts", j + 1) - i, F.lit(k)))), F.lit(0).cast("long"), lambda a, n: a + n)
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))


def judged(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with the counts of each text, ``score`` (mean log ratio of its n-grams) and the verdicts.

    A null text has no words and fails the base rules.
    """
    text, words = F.coalesce("text", F.lit("")), F.col("_words")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    total = F.aggregate(ngram_buckets(words), F.lit(0.0), lambda a, b: a + F.get(table, b.cast("int")))
    counted = (repeated_words(word_hashes(docs))
               .withColumn("_lines", lines)
               .withColumn("n_words", F.size(words).cast("long"))
               .withColumn("word_chars", F.length(F.regexp_replace(text, SPACE, "")).cast("long"))
               .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
               .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
               .withColumn("score", total / (2 * F.size(words) + PRIOR_NGRAMS)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("score") >= THRESHOLD)))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good, in the order of a hash, ``TRUSTED_ROWS`` at most."""
    return (labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts of all documents, with the labelled good ones as trusted text."""
    docs = read_table(spark, data_dir, "documents")
    ratios = likelihood_ratios(docs, trusted_ids(read_table(spark, data_dir, "labels")))
    return judged(docs.select("doc_id", "text"), ratios).select("doc_id", *COUNTS, "score", "base_failed", "kept")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns.

    Rows leave by ``inline``: a plain filter on the verdict would be pushed below the columns that lead to
    it and work each of them out many times.
    """
    rows = docs.select(F.struct("*").alias("_row"), "text")
    kept = judged(rows, likelihood_ratios(docs, trusted_ids(labels)))
    return kept.select(F.inline(F.when(F.col("kept"), F.array("_row"))))
