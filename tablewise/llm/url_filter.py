"""Filtering of URLs by a policy, and by association rules where it is silent.

The policy allows or blocks hosts and paths.  The URLs that it decides are the
labels from which FP-growth mines combinations of URL tokens that go with one
verdict.  Rules with enough support and confidence then judge the other URLs.
They are found through an inverted index: each rule is posted under its rarest
token, so a URL meets only the rules that it can satisfy.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.session import run_folder

POLICY = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
          ("com/fr/", "allow"), ("com/de/", "block"))
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else empty."""
    found = F.regexp_extract(url, _PARTS, 1)
    return F.coalesce(F.translate(found, CAPITALS, CAPITALS.lower()), F.lit(""))


def path(url: Column) -> Column:
    """The part from the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def policy_rule(host_: Column, path_: Column, policy=POLICY) -> Column:
    """The longest rule whose host is the URL's or a parent domain and whose path it starts with."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(policy, key=lambda entry: len(entry[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host_ == domain) | host_.endswith("." + domain)) & path_.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def tokens(host_: Column, path_: Column) -> Column:
    """Domain labels and path segments as distinct items, with digits generalised."""
    def named(prefix: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda part: part != ""),
                           lambda part: F.concat(F.lit(prefix), part))

    segments = F.split(F.regexp_replace(F.lower(path_), "[0-9]+", "0"), "/")
    return F.sort_array(F.array_distinct(F.concat(named("host:", F.split(host_, r"\.")),
                                                  named("path:", segments))))


def always_together(labelled: DataFrame, min_support: float) -> DataFrame:
    """One map that takes tokens found in exactly the same rows of ``items`` to the first of them.

    FP-growth would list every subset of such tokens, twice as many with each further one,
    though all of them say the same.  Only tokens of enough support can enter a rule,
    so the map holds at most the mean number of tokens per row divided by ``min_support``.
    """
    least = min_support * labelled.count()
    row = F.xxhash64("items").cast("decimal(20,0)")
    used = (labelled.select(F.explode("items").alias("token"), row.alias("row")).groupBy("token")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("row").alias("rows")).where(F.col("n") >= least))
    shared = (used.groupBy("n", "rows").agg(F.sort_array(F.collect_list("token")).alias("tokens"))
              .where(F.size("tokens") > 1))
    pairs = shared.select(F.explode("tokens").alias("token"), F.col("tokens")[0].alias("first"))
    return pairs.agg(F.map_from_entries(F.collect_list(F.struct("token", "first"))).alias("first_of"))


def mine(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules (items, verdict, confidence, support) from rows of ``items`` and ``verdict``.

    A rule is dropped if a part of its items gives the same verdict at least as surely.
    """
    marked = labelled.select(F.array_append("items", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(marked)
    rules = (model.associationRules.where(F.col("consequent")[0].startswith("verdict:"))
             .select(F.sort_array("antecedent").alias("items"),
                     F.substring(F.col("consequent")[0], 9, 99).alias("verdict"),
                     "confidence", "support"))
    parts = (rules.select("items", "verdict", "confidence", F.explode("items").alias("gone"))
             .withColumn("part", F.array_remove("items", F.col("gone"))))
    shorter = rules.select(F.col("items").alias("part"), "verdict", F.col("confidence").alias("surer"))
    needless = parts.join(shorter, ["part", "verdict"]).where("surer >= confidence").select("items", "verdict")
    return rules.join(needless, ["items", "verdict"], "left_anti")


def judge(pages: DataFrame, url_col: str = "url", policy=POLICY, min_support: float = 0.005,
          min_confidence: float = 0.8, otherwise: str = "allow") -> DataFrame:
    """All rows and columns of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the policy's, or null.  Then the surest mined rule decides, the one
    of larger support and then of smaller items among equals; URLs that no rule
    fits, and those that are null or have no ``://``, get ``otherwise``.
    """
    named = pages.withColumns({"host": host(F.col(url_col)), "path": path(F.col(url_col))})
    ruled = named.withColumn("rule", policy_rule(F.col("host"), F.col("path"), policy))
    verdicts = F.create_map(*[F.lit(x) for entry in policy for x in entry])
    ready = ruled.withColumn("_items", tokens(F.col("host"), F.col("path")))
    labelled = ready.where("rule is not null").select(F.col("_items").alias("items"))
    # From here on, any of the tokens that always occur together stands for all of them.
    first_of = always_together(labelled, min_support).scalar()
    merged = F.array_distinct(F.transform("_items", lambda token: F.coalesce(
        F.try_element_at(F.col("_first_of"), token), token)))
    ready = ready.withColumn("_first_of", first_of).withColumn("_items", merged).drop("_first_of")
    labelled = (ready.where("rule is not null")
                .select(F.col("_items").alias("items"), verdicts[F.col("rule")].alias("verdict")))
    rules = mine(labelled, min_support, min_confidence)
    open_urls = ready.where("rule is null").select("_items").distinct()
    usual = (open_urls.select(F.explode("_items").alias("token")).groupBy("token")
             .agg(F.count("*").alias("urls")))
    index = (rules.select("*", F.explode("items").alias("token")).join(usual, "token")
             .groupBy("items", "verdict", "confidence", "support")
             .agg(F.min_by("token", F.struct("urls", "token")).alias("token")))
    order = F.struct("confidence", "support", -F.size("items"), "verdict")
    mined = (open_urls.select("_items", F.explode("_items").alias("token")).join(index, "token")
             .where(F.size(F.array_except("items", "_items")) == 0)
             .groupBy("_items").agg(F.max_by("verdict", order).alias("_mined")))
    # Written first, so that Spark can split the URLs that share one list of tokens.
    target = run_folder(pages.sparkSession, "url-verdicts")
    mined.write.parquet(target)
    return (ready.join(pages.sparkSession.read.schema(mined.schema).parquet(target), "_items", "left")
            .withColumn("verdict", F.coalesce(verdicts[F.col("rule")],
                                              F.when(F.col("rule").isNull(), F.col("_mined")),
                                              F.lit(otherwise)))
            .drop("_items", "_mined"))
