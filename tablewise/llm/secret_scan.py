"""Secret scans with a ledger of what has been scanned.

Every version of a text is addressed by the hash of its content.  The ledger
remembers which rule versions each content has met, so a run scans only the new
pairs, however many paths or versions share a content, and then joins the
findings back to all of them.  Changing a rule changes its version and brings
back exactly that rule's scans.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.columns import bind


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


# White space, written-out line breaks and signs that quote or indent lines.
_GAP = r"""(?:[\s>#*|"',+]|\\[nrt])++"""
# A key up to its END line.  If that is missing, its headers and base64 lines.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:"
    r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info|Comment):[^\n\\]*+)*+(?:{_GAP}[A-Za-z0-9+/=]{{16,}}+)*+"
    rf"""(?:{_GAP}[A-Za-z0-9+/=]++(?=[\x20\t\r]*(?:\n|\z)|["'\\]))?+)""")

RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=6),
    # Runs of one class of characters are matched whole, so a length inside the
    # pattern drops the same matches as a check afterwards.
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
GROUP = 256     # matches whose places are computed together
SPANS = "array<struct<start:int,end:int,rule:int>>"
LEDGER = "blob string, versions array<string>, found array<struct<version:string,start:int,end:int>>"


def spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive), in code points, of the rule's matches from left to right."""
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    matches = F.arrays_zip(
        F.transform(gaps, lambda gap: F.length(gap)).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.length(m)).alias("all"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)),
                    lambda m: F.length(m)).alias("part"))
    kind = "array<struct<start:int,end:int,part:int>>"

    def placed(some: Column, at: Column) -> Column:
        """Where the text behind ``some`` matches begins, and their places."""
        start = F.struct(at.alias("at"), F.array().cast(kind).alias("out"))
        return F.aggregate(some, start, lambda s, m: F.struct(
            (s["at"] + m["gap"] + m["all"]).alias("at"),
            F.concat(s["out"], F.array(F.struct((s["at"] + m["gap"]).alias("start"),
                                                (s["at"] + m["gap"] + m["all"]).alias("end"),
                                                m["part"].alias("part")))).alias("out")))

    def in_groups(all_: Column) -> Column:
        """The places of all matches, group by group, so that no long array is copied for each."""
        groups = F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(GROUP)),
                             lambda first: F.slice(all_, first, GROUP))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("out"))
        return F.flatten(F.aggregate(groups, start, lambda s, group: bind(
            placed(group, s["at"]), lambda new: F.struct(
                new["at"].alias("at"), F.concat(s["out"], F.array(new["out"])).alias("out"))),
            lambda s: s["out"]))

    found = bind(F.filter(matches, lambda m: m["all"].isNotNull()), in_groups)
    return F.when(text.rlike(rule.pattern),
                  F.filter(found, lambda s: s["part"] >= rule.least)).otherwise(F.array().cast(kind))


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; an empty one if there is none yet."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan(texts: DataFrame, ledger: str, text_col: str = "text",
         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All rows and columns of ``texts`` with their findings in column ``secrets``.

    ``secrets`` is an array of (start, end, rule), ordered so; ``rule`` is the
    position in ``rules``.  It is empty for texts without a secret and for nulls.
    Each distinct content is scanned only with the rule versions that the ledger
    at ``ledger`` does not know for it, and the ledger then gains them.
    """
    spark = texts.sparkSession
    versions = [rule.version for rule in rules]
    blob = F.sha2(F.col(text_col), 256)
    seen = (_ledger(spark, ledger).groupBy("blob")
            .agg(F.flatten(F.collect_set("versions")).alias("seen")))
    wanted = F.array(*map(F.lit, versions))
    new = (texts.where(F.col(text_col).isNotNull())
           .select(blob.alias("blob"), F.col(text_col).alias("text"))
           .groupBy("blob").agg(F.any_value("text").alias("text"))
           .join(seen, "blob", "left")
           .withColumn("versions", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
           .where(F.size("versions") > 0))

    def found(rule: Rule) -> Column:
        places = F.transform(spans(F.col("text"), rule), lambda s: F.struct(
            F.lit(rule.version).alias("version"), s["start"].alias("start"), s["end"].alias("end")))
        none = F.array().cast("array<struct<version:string,start:int,end:int>>")
        return F.when(F.array_contains("versions", rule.version), places).otherwise(none)

    (new.select("blob", "versions", F.concat(*map(found, rules)).alias("found"))
     .write.mode("append").parquet(ledger))
    number = F.create_map(*[F.lit(x) for i, v in enumerate(versions) for x in (v, i)])
    findings = (_ledger(spark, ledger).where(F.size("found") > 0)
                .select("blob", F.explode("found").alias("f"))
                .where(F.col("f.version").isin(versions))
                .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct(
                    F.col("f.start").alias("start"), number[F.col("f.version")].alias("rule"),
                    F.col("f.end").alias("end")))).alias("hits")))
    rows = texts.select(F.struct("*").alias("row"), blob.alias("blob")).join(findings, "blob", "left")
    hits = F.transform("hits", lambda s: F.struct(s["start"], s["end"], s["rule"])).cast(SPANS)
    return rows.select(*[F.col("row")[name].alias(name) for name in texts.columns if name != "secrets"],
                       F.coalesce(hits, F.array().cast(SPANS)).alias("secrets"))


def listed(secrets: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Findings as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rule"]), s["start"], s["end"])), ",")


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with every stretch covered by findings replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    cut = F.aggregate(secrets, start, lambda s, f: F.when(f["end"] <= s["at"], s).otherwise(F.struct(
        f["end"].alias("at"),
        F.concat(s["out"], F.when(f["start"] >= s["at"], F.array(
            F.substring(text, s["at"] + 1, f["start"] - s["at"]), F.lit(mark)))
            .otherwise(F.array().cast("array<string>"))).alias("out"))),
        lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, cut).otherwise(text)
