"""Find credentials in texts, scanning each content only once.

A ledger addresses contents by their SHA-256 and remembers which versions of which rules have
seen each. A scan looks only at pairs of content and rule version that the ledger lacks, adds
them, and joins the findings back to every row that holds the content, whichever of its
historical versions that is. Changing a rule means raising its version: then this rule alone
runs over the known contents again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.session import work_dir
from carelake.tables import write_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
]

LEDGER = "blob string, rules array<string>, spans array<struct<start:long, kind_no:int, kind:string, end:long, rule:string>>"


def _spans(texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """``blob`` and ``spans`` (in order) of the texts in which a rule that is due finds something.

    ``texts`` has ``blob``, ``text`` and ``due``, the names of the rules to apply. Spark gives the
    matches and the text between them; their running lengths are the positions. Repeated rows of
    ``texts`` count once.
    """
    text = F.col("text")

    def matches(number: int, rule: Rule) -> F.Column:
        parts = F.arrays_zip(
            F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
            F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
            F.split(text, rule.pattern, -1).alias("gap"))
        listed = F.transform(parts, lambda part, at: F.struct(
            F.lit(number).alias("kind_no"), F.lit(rule.kind).alias("kind"), F.lit(rule.name).alias("rule"), at.alias("at"),
            F.char_length(part["gap"]).alias("gap"), F.char_length(part["match"]).alias("length"),
            (F.char_length(part["value"]) >= rule.least).alias("kept")))
        return F.when(F.array_contains("due", rule.name) & text.rlike(rule.pattern), listed).otherwise(F.array())

    found = [matches(number, rule) for number, rule in enumerate(rules)]
    rows = texts.select("blob", F.explode(F.concat(*found)).alias("m")).select("blob", "m.*").dropDuplicates(["blob", "kind_no", "at"])
    before = Window.partitionBy("blob", "kind_no").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(before)
    return (rows.withColumn("end", end.cast("long")).where("kept")
            .select("blob", F.struct((F.col("end") - F.col("length")).alias("start"), "kind_no", "kind", "end", "rule").alias("span"))
            .groupBy("blob").agg(F.sort_array(F.collect_set("span")).alias("spans")))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger at a path; an empty one if nothing was written there yet."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def update_ledger(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text",
                  rules: list[Rule] = RULES) -> None:
    """Scan the contents of ``docs`` that some rule version has not seen, and add them to the ledger.

    Of rows with equal content one is read again for the scan; the others are known by their
    hash alone. The ledger grows by one committed write, so a stopped scan leaves it as it was.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.sha2(text, 256).alias("blob"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("row"),
                        text.alias("text"))
    known = read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule"))
    due = (texts.groupBy("blob").agg(F.min("row").alias("row"))
           .select("blob", "row", F.explode(F.array(*[F.lit(r.name) for r in rules])).alias("rule"))
           .join(known, ["blob", "rule"], "left_anti")
           .groupBy("blob").agg(F.first("row").alias("row"), F.collect_set("rule").alias("due")))
    due = write_table(due, work_dir(spark, "secret-scan-due"))
    spans = _spans(texts.join(due.hint("shuffle_hash"), ["blob", "row"]), rules)
    (due.join(spans, "blob", "left").select("blob", F.col("due").alias("rules"), F.coalesce("spans", F.array()).alias("spans"))
     .write.mode("append").parquet(ledger))


def findings(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text",
             keep: list[str] | None = None, rules: list[Rule] = RULES) -> DataFrame:
    """Scan what is new and add ``secret_spans`` to the ``keep`` columns (default: all).

    Spans list start and end (code points, end exclusive) and kind, in order of start, then of
    the rules. They come from the current version of each rule only. A null text counts as
    empty. An input column named ``secret_spans`` is replaced.
    """
    update_ledger(docs, ledger, id_col, text_col, rules)
    current = F.array(*[F.lit(r.name) for r in rules])
    spans = (read_ledger(docs.sparkSession, ledger).select("blob", F.explode("spans").alias("span"))
             .where(F.array_contains(current, F.col("span.rule")))
             .groupBy("blob").agg(F.sort_array(F.collect_set("span")).alias("found")))
    keep = [c for c in (docs.columns if keep is None else keep) if c != "secret_spans"]
    blob = F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256)
    return (docs.select(*keep, blob.alias("__blob"))
            .join(spans.withColumnRenamed("blob", "__blob").hint("shuffle_hash"), "__blob", "left")
            .select(*keep, F.coalesce("found", F.array()).alias("secret_spans")))


def masked(text: F.Column, spans: F.Column, mark: str = "[secret]") -> F.Column:
    """``text`` with each stretch that ``spans`` cover replaced by ``mark``.

    The text is taken apart once, so many secrets in one text take no longer than its length asks for.
    """
    # What is left of the text lies between the end of all spans so far and the start of the next one.
    gap = lambda a, b: F.struct(a.cast("int").alias("start"), b.cast("int").alias("end"))
    state = F.struct(F.array().cast("array<struct<start:int,end:int>>").alias("gaps"), F.lit(0).cast("long").alias("at"))
    step = lambda s, p: F.struct(
        F.when(p["start"] < s["at"], s["gaps"]).otherwise(F.concat(s["gaps"], F.array(gap(s["at"], p["start"])))).alias("gaps"),
        F.greatest(s["at"], p["end"]).alias("at"))
    gaps = F.aggregate(spans, state, step, lambda s: F.concat(s["gaps"], F.array(gap(s["at"], F.char_length(text)))))
    # A lambda's variables are worked out once, other columns within it for each element.
    parts = F.struct(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)).alias("characters"), gaps.alias("gaps"))
    joined = F.transform(F.array(parts), lambda p: F.array_join(F.transform(p["gaps"], lambda g: F.array_join(
        F.slice(p["characters"], g["start"] + 1, g["end"] - g["start"]), "")), mark))
    return F.when(F.size(spans) == 0, text).otherwise(joined[0])


def document_secrets(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document, with a ledger that this run starts."""
    docs = spark.read.parquet(f"{lake_dir}/documents.parquet")
    spans = F.col("secret_spans")
    listed = F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(rule: Rule) -> F.Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == rule.kind)).cast("long").alias(f"n_{rule.kind}")

    return (findings(docs, work_dir(spark, "secret-ledger"), keep=["doc_id"])
            .select("doc_id", *map(count, RULES), F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans")))
