"""Quality rules for documents: counts over words and lines, and a likelihood ratio.

The ratio compares two multinomials over n-grams, one of all trusted documents
and one of the whole corpus.  A document's score is the mean
log-likelihood ratio of its n-grams, so its length has no influence, and every
document whose score reaches the threshold passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.llm.columns import WHITE_SPACE, bind, words
from tablewise.session import run_folder

WINDOW = 8
# Rarer n-grams are hashed to so many values for each n-gram of the corpus, so hardly any two meet by chance.
SPREAD = 4096
# Up to so many trusted ids, and so many of the most frequent n-grams, are sent to every task.
MOST_SENT = 2_000_000
MOST_COMMON = 200_000


def repeated_words(tokens: Column) -> Column:
    """Words inside windows of eight words that occur at least twice in ``tokens``.

    Windows are compared by 64-bit hashes, built up from those of two and four words.
    """
    def joined(hashes: Column, step: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = bind(ordered, lambda rows: F.filter(rows, lambda row, k: F.coalesce(
            (row["h"] == F.get(rows, k - 1)["h"]), F.lit(False)) | F.coalesce(
            (row["h"] == F.get(rows, k + 1)["h"]), F.lit(False))))
        places = F.sort_array(F.transform(again, lambda row: row["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda seen, i: F.struct(
            (seen["n"] + i + WINDOW - F.greatest(i, seen["end"])).alias("n"),
            (i + WINDOW).alias("end")), lambda seen: seen["n"])

    def of_windows(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows),
                      covered(windows)).otherwise(0)

    single = F.transform(tokens, lambda word: F.xxhash64(word))
    eights = bind(single, lambda one: bind(joined(one, 1), lambda two: bind(
        joined(two, 2), lambda four: F.slice(joined(four, 4), 1, F.size(four) - WINDOW + 1))))
    return F.when(F.size(tokens) > WINDOW, bind(eights, of_windows)).otherwise(0)


def counts(text: Column) -> Column:
    """Struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    return bind(words(text), lambda tokens: F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bind(lines, lambda rows: F.size(rows) - F.size(F.array_distinct(rows)))
        .cast("long").alias("n_dup_lines"),
        repeated_words(tokens).cast("long").alias("n_repeat_words")))


def n_grams(text: Column) -> Column:
    """64-bit hashes of the text's pieces and of its pairs of neighbouring pieces.

    A piece is a run of letters, of digits or of other signs.
    """
    pieces = F.regexp_extract_all(text, F.lit(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"), F.lit(0))
    return bind(F.transform(pieces, lambda piece: F.xxhash64(piece)), lambda ones: F.concat(
        ones, F.transform(F.slice(ones, 2, F.greatest(F.size(ones) - 1, F.lit(0))),
                          lambda h, i: F.xxhash64(F.get(ones, i), h))))


def most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """The rows of ``counted`` with the largest ``n``: as many as ``most`` allows without parting equal ones."""
    so_far = F.sum("rows").over(Window.orderBy(F.desc("n")))
    least = (counted.groupBy("n").agg(F.count("*").alias("rows")).select("n", so_far.alias("so_far"))
             .where(F.col("so_far") <= most).agg(F.min("n")).first()[0])
    return counted.where(F.col("n") >= F.lit(least).cast("long"))


def scores(texts: DataFrame, trusted: DataFrame, folder: str, prior: float = 10.0) -> DataFrame:
    """``key`` and ``score``, the mean log ratio of trusted to corpus frequency, of every text.

    ``texts`` has ``key``, ``id`` and ``text``, and ``trusted`` has ``id``; texts without
    n-grams are left out.  ``prior`` n-grams distributed like the corpus are added to
    every n-gram of the trusted side, so rare n-grams speak neither for nor against
    a document.

    Every n-gram is counted in all texts.  The few that are frequent in a sample are
    counted first, below ``folder``, and sent to every task.  The others, none of
    them frequent enough to burden one task, meet once by their hashes, which counts
    and weighs them together.
    """
    spark = texts.sparkSession
    ids = trusted.where("id is not null").distinct().withColumn("good", F.lit(1))
    if ids.count() <= MOST_SENT:        # else Spark moves the texts to their ids
        ids = F.broadcast(ids)
    grams = texts.join(ids, "id", "left").select("key", "good", F.explode(n_grams(F.col("text"))).alias("gram"))

    (texts.where(F.pmod("key", F.lit(50)) == 0).select(F.explode(n_grams(F.col("text"))).alias("gram"))
     .groupBy("gram").agg(F.count("*").alias("n")).write.parquet(f"{folder}/sample"))
    sample = spark.read.parquet(f"{folder}/sample")
    frequent = F.broadcast(most_frequent(sample, MOST_COMMON).select("gram", F.col("gram").alias("common")))
    # The row without a hash holds the number of all other n-grams.
    (grams.join(frequent, "gram", "left").groupBy("common")
     .agg(F.count("*").alias("corpus"), F.count("good").alias("good")).write.parquet(f"{folder}/common"))
    counted = spark.read.parquet(f"{folder}/common")
    total = counted.agg(F.sum("corpus").alias("corpus"), F.sum("good").alias("good")).first()
    share = (total["good"] or 0) / (total["corpus"] or 1)

    def weight(corpus: Column, good: Column) -> Column:
        # In whole millionths, so that sums do not depend on their order.
        return F.round(F.log((good + prior) / (corpus * share + prior)) * 1e6).cast("long").alias("weight")

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(F.sum("weight").alias("weight"), F.count("*").alias("n"))

    common = F.broadcast(counted.where("common is not null")
                         .select(F.col("common").alias("gram"), weight(F.col("corpus"), F.col("good"))))
    # The shuffle's rows compress best if all that a text's n-grams share stands together.
    width = max(total["corpus"] or 0, 1 << 20) * SPREAD
    same = Window.partitionBy("gram")
    others = (grams.join(common, "gram", "left_anti")
              .select(F.pmod("gram", F.lit(width)).alias("gram"), "good", "key")
              .select("key", weight(F.count("*").over(same), F.count("good").over(same))))
    return (summed(grams.drop("good").join(common, "gram")).union(summed(others)).groupBy("key")
            .agg((F.sum("weight") / F.sum("n") / 1e6).alias("score")))


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = -0.2, least_words: int = 20,
          repeat_percent: int = 30, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with a struct column ``quality``.

    It holds the counts of ``counts``, ``base_failed`` (fewer than ``least_words``
    words, or more than ``repeat_percent`` percent of them inside repeated
    windows), ``score`` and ``kept``: not ``base_failed`` and a score of at least
    ``threshold``.  A null text counts as empty.  Without any trusted document all
    scores are 0 and only the base rules decide.  Frequent n-grams are
    written below the session's shared folder.
    """
    folder = run_folder(docs.sparkSession, "quality-rules")
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Rows with the same id and text share a key, and their common mean is that of each.
    key = F.xxhash64(id_col, text).alias("key")
    scored = scores(docs.select(key, F.col(id_col).alias("id"), text.alias("text")),
                    trusted.select(F.col(id_col).alias("id")), folder)
    rows = (docs.select(F.struct("*").alias("row"), key, counts(text).alias("found"))
            .join(scored, "key", "left"))
    failed = ((F.col("found.n_words") < least_words)
              | (100 * F.col("found.n_repeat_words") > repeat_percent * F.col("found.n_words")))
    score = F.coalesce("score", F.lit(0.0))
    quality = F.struct("found.*", failed.alias("base_failed"), score.alias("score"),
                       (~failed & (score >= threshold)).alias("kept"))
    return rows.select(*[F.col("row")[name].alias(name) for name in docs.columns if name != "quality"],
                       quality.alias("quality"))
