"""Secret scan over every stored version of every file, through a ledger.

Texts are addressed by their SHA-256.  The ledger, a folder with two tables,
remembers which rule versions have seen which text:

* ``scanned``  (blob, rules): rule versions applied to a text so far
* ``findings`` (blob, rule, kind, rank, start, end): what they found

A run scans each distinct text once, and only with the rule versions that have
not seen it; findings then go back to every path that holds the text.
Findings are written before the marks, so an interrupted run is repeated by
the next one, and findings that were written twice are read once.

Only built-in column functions run here.  Offsets are code points, ends are
exclusive.  A null text counts as empty, an empty text has no findings, and
equal rows are separate paths of one text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` is applied leftmost and without overlaps;
    matches whose ``group`` is shorter than ``least`` are dropped.  Raise
    ``version`` with every change, so that stored texts are scanned again."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_KINDS = ("assign", "access", "hex")
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
    Rule("pem", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", version=2),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,80}:[^\s/:@]{3,80}@"),
)


def blob_of(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """Matches of one rule in order, each with the length of the gap before it."""
    pattern = F.lit(rule.pattern)
    pairs = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"), F.split(text, rule.pattern, -1).alias("gap")
    )

    def describe(pair: Column, i: Column) -> Column:
        hit = pair["hit"]
        value = F.regexp_extract(hit, rule.pattern, rule.group) if rule.group else hit
        return F.struct(
            F.lit(rule.key).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rank).alias("rank"),
            i.alias("nth"),
            F.char_length(pair["gap"]).alias("gap"),
            F.char_length(hit).alias("length"),
            (F.char_length(value) >= rule.least).alias("valid"),
        )

    # The last gap follows the last match and has none of its own.
    return F.transform(F.filter(pairs, lambda p: p["hit"].isNotNull()), describe)


def scan_texts(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Findings in ``texts`` (blob, text, pending: keys of the rules to apply)."""
    found = [
        F.when(F.array_contains("pending", r.key) & F.col("text").rlike(r.pattern), _matches(F.col("text"), r, i))
        for i, r in enumerate(rules)
    ]
    in_order = Window.partitionBy("blob", "rule").orderBy("nth")
    return (
        texts.select("blob", F.explode(F.concat(*[F.coalesce(f, F.array()) for f in found])).alias("m"))
        .select("blob", "m.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(in_order))
        .where("valid")
        .select("blob", "rule", "kind", "rank", (F.col("end") - F.col("length")).alias("start"), "end")
    )


def _exists(spark, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the texts of ``versions`` (blob, text) that the ledger has not seen."""
    spark = versions.sparkSession
    keys = F.array(*[F.lit(r.key) for r in rules])
    # Copies of a text meet in the map tasks first; only one travels from each.
    texts = versions.groupBy("blob").agg(F.first("text").alias("text"))
    if _exists(spark, f"{ledger}/scanned/_SUCCESS"):
        seen = spark.read.parquet(f"{ledger}/scanned").groupBy("blob")
        texts = texts.join(seen.agg(F.flatten(F.collect_set("rules")).alias("seen")), "blob", "left")
    else:
        texts = texts.withColumn("seen", F.array().cast("array<string>"))
    pending = F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>")))
    texts = texts.withColumn("pending", pending).where(F.size("pending") > 0).drop("seen")
    scan_texts(texts, rules).write.mode("append").parquet(f"{ledger}/findings")
    marks = versions.select("blob").distinct().withColumn("rules", keys)
    if _exists(spark, f"{ledger}/scanned/_SUCCESS"):
        known = spark.read.parquet(f"{ledger}/scanned").where(F.size(F.array_except(keys, "rules")) == 0)
        marks = marks.join(known, "blob", "left_anti")
    marks.write.mode("append").parquet(f"{ledger}/scanned")


def findings_by_path(paths: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``paths`` (any columns and blob) with the array ``found`` of their text's
    findings (start, rank, kind, end), in order of start and rule; empty if none."""
    keys = [r.key for r in rules]
    one = (
        paths.sparkSession.read.parquet(f"{ledger}/findings")
        .where(F.col("rule").isin(keys))
        .distinct()
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("found"))
    )
    empty = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return paths.join(one, "blob", "left").withColumn("found", F.coalesce("found", empty))


def spans_text(found: Column) -> Column:
    """``kind:start:end`` of each finding, comma-joined."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def count_kind(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long")


def of_kinds(found: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(found, lambda x: reduce(lambda a, b: a | b, [x["kind"] == k for k in kinds]))
