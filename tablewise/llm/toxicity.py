"""Toxicity scores from gradient-boosted trees over a few dense text features.

The features are densities of abusive words, how close they stand to a
second-person pronoun, and the rates of capitals, punctuation and disguised
words.  Abusive words are a short list of insults and, as every language and
community has its own, word beginnings that the labelled texts show to be typical
of toxic ones.  An isotonic fit on rows that the trees have not seen turns the
trees' output into calibrated scores.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSULTS = ("clown disgusting garbage idiot loser moron pathetic scum stupid trash worthless "
           "dumb imbecile jerk vermin filth").split()
SECOND_PERSON = "you your you're yourself du dich dein deine euch tu toi vous votre tú usted ustedes vosotros".split()
FEATURES = ("hits", "density", "distinct", "near_you", "near_share", "disguised", "disguised_rate",
            "capitals", "exclaims", "punctuation", "digits", "log_words")
NEAR = 60   # characters between an insult and a pronoun that still count as close

# Letters joined by signs or digits, or single letters set apart by spaces.
# Neither is tried again from within a run of letters, however long that is.
_DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:[*@$!013457]++[^\W\d_]++)++|(?<!\S)(?:[^\W\d_][ .-]){3,}[^\W\d_](?!\S)")
_LOOKALIKE = str.maketrans("@$!013457", "asioleast")


def _automaton(words: list[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in words:
        found.add_word(word, len(word))
    found.make_automaton()
    return found


def _places(automaton: ahocorasick.Automaton, text: str) -> dict[int, int]:
    """Start and end of the automaton's entries in ``text`` that begin a word."""
    return {last + 1 - size: last + 1 for last, size in automaton.iter(text)
            if last < size or not text[last - size].isalpha()}


class FeatureReader:
    """Computes ``FEATURES`` of a text for lists of abusive word beginnings and of pronouns."""

    def __init__(self, abuse: list[str], pronouns: list[str]):
        self._abuse = _automaton(abuse)
        self._pronouns = _automaton(pronouns)
        self._masked = re.compile("|".join(
            "".join(f"[{re.escape(c)}*]" for c in word) for word in abuse))

    def _undisguised(self, token: str) -> bool:
        letters = re.sub(r"[ .-]", "", token).translate(_LOOKALIKE)
        return self._masked.match(letters) is not None

    def read(self, text: str) -> list[float]:
        lower = text.lower()
        hits = _places(self._abuse, lower)
        disguised = sum(self._undisguised(m[0]) for m in _DISGUISED.finditer(lower))
        near = sum(bool(_places(self._pronouns, lower[max(0, start - NEAR):end + NEAR]))
                   for start, end in hits.items())
        signs = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=128)
        size = max(len(text), 1)
        words = text.count(" ") + text.count("\n") + 1
        return [len(hits), len(hits) / words, len({lower[a:b] for a, b in hits.items()}), near,
                near / max(len(hits), 1), disguised, disguised / words, signs[65:91].sum() / size,
                signs[33] / size, (signs[33:48].sum() + signs[58:65].sum()) / size,
                signs[48:58].sum() / size, math.log(words)]


def typical_beginnings(labelled: DataFrame, most: int = 400, least_evidence: float = 18.0) -> list[str]:
    """Word beginnings of three to eight letters that set toxic texts apart, most telling first.

    ``labelled`` holds ``text`` and ``label``.  The evidence is the log-likelihood
    ratio of a beginning's document counts; at ``least_evidence`` chance alone hardly
    puts one on the list.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    starts = F.array_distinct(F.flatten(F.transform(words, lambda word: F.transform(
        F.sequence(F.lit(3), F.least(F.length(word), F.lit(8))), lambda n: F.substring(word, F.lit(1), n)))))
    total = labelled.agg(F.count("*"), F.sum("label")).first()
    clean, toxic = total[0] - (total[1] or 0), total[1] or 0
    if not clean or not toxic:
        return []

    def part(found, all_, share):
        return F.when(found > 0, found * F.log(found / (all_ * share))).otherwise(0.0)

    share = (F.col("bad") + F.col("good")) / (clean + toxic)
    evidence = 2 * (part(F.col("bad"), toxic, share) + part(F.col("good"), clean, share)
                    + part(toxic - F.col("bad"), toxic, 1 - share)
                    + part(clean - F.col("good"), clean, 1 - share))
    table = (labelled.select("label", F.explode(starts).alias("start")).groupBy("start")
             .agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
             .where((F.col("bad") >= 3) & (F.col("bad") * clean > 5 * F.col("good") * toxic))
             .withColumn("evidence", evidence).where(F.col("evidence") >= least_evidence))
    return [row["start"] for row in table.orderBy(F.desc("evidence"), "start").limit(most).collect()]


def features(docs: DataFrame, abuse: list[str], id_col: str = "doc_id", text_col: str = "text",
             pronouns: list[str] = SECOND_PERSON) -> DataFrame:
    """The id and ``features`` (array<double>) of every whole text; null counts as empty."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FeatureReader(abuse, pronouns)
        for batch in batches:
            rows = [reader.read(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.float64()))], [id_col, "features"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(read, f"`{id_col}` {kind}, features array<double>")


def score(docs: DataFrame, labels: DataFrame, folder: str, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic", most_labels: int = 20_000) -> DataFrame:
    """The id, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every document.

    ``labels`` marks documents with 0 or 1; other marks are ignored.  At most
    ``most_labels`` of them, first by hashed id, train the model: four fifths the
    word list and the trees, and one fifth the calibration.  Without labels of both kinds there is
    nothing to learn, and every score is 0.  The features are written below
    ``folder`` and serve training and scoring alike.
    """
    spark = docs.sparkSession
    # The labels' number is bounded, so they can be sent to every task.
    chosen = F.broadcast(
        labels.select(id_col, F.col(label_col).cast("double").alias("label"))
        .where(F.col("label").isin(0.0, 1.0)).dropDuplicates([id_col])
        .orderBy(F.xxhash64(id_col), id_col).limit(most_labels)
        .withColumn("calibrates", F.pmod(F.xxhash64(F.lit("calibration"), id_col), F.lit(5)) == 0))
    learned = typical_beginnings(docs.select(id_col, F.col(text_col).alias("text"))
                                 .join(chosen.where("not calibrates"), id_col))
    features(docs, sorted({*INSULTS, *learned}), id_col, text_col).write.parquet(f"{folder}/features")
    table = spark.read.parquet(f"{folder}/features")
    vectors = table.withColumn("features", array_to_vector("features"))
    vectors.join(chosen, id_col).repartition(2).write.parquet(f"{folder}/training")
    training = spark.read.parquet(f"{folder}/training").cache()
    kinds = {(row["calibrates"], row["label"]) for row in
             training.select("calibrates", "label").distinct().collect()}
    if not {(False, 0.0), (False, 1.0)} <= kinds:
        return table.select(id_col, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, maxBins=64, seed=11,
                          minInstancesPerNode=5).fit(training.where("not calibrates"))

    def raw(rows: DataFrame) -> DataFrame:
        return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])

    if {(True, 0.0), (True, 1.0)} <= kinds:
        held = raw(training.where("calibrates")).select("label", "raw")
        curve = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(held)
        scored = curve.transform(raw(vectors).select(id_col, "raw"))
    else:
        scored = raw(vectors).withColumn("score", F.col("raw"))
    training.unpersist()
    return (scored.select(id_col, F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
