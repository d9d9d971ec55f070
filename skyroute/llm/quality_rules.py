"""Quality rules as a ledger: measure every text once, keep one bit per failed rule.

``ledger`` adds the measurements and ``failed``, a bitmask with a bit for each
rule of ``RULES`` that the text breaks.  A policy is just another mask, so a new
version of the filter, or the effect of leaving a rule out, is a bitwise
question to the stored ledger; no text is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.llm.corpus import BLANKS, documents, whole_text, words

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Rule name -> condition under which a text fails; its place in this table is its bit.
RULES = {
    "few_words": "n_words < 50",
    "repeated_passages": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "duplicate_lines": "10 * n_dup_lines > n_words",
}
BASE = ("few_words", "repeated_passages")

#: Versions of the filter; a text is kept if it breaks none of the policy's rules.
POLICIES = {"base": BASE, "v1": tuple(RULES)}


def mask(rules: tuple[str, ...] | list[str]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def _neighbours(array: Column, place: Column) -> list[Column]:
    return [F.get(array, place - 1), F.get(array, place + 1)]


def _repeated_words(texts: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside three-word windows that occur twice or more in their text.

    Windows are sorted by hash with their place in the low bits; neighbours of
    equal hash are candidates, and only those are compared by their words.
    """
    place_bits = (F.pow(F.lit(2.0), F.ceil(F.log2(F.size("w") + F.lit(1.0)))).cast("long") - 1)
    w, low, keys, near = F.col("w"), F.col("low"), F.col("keys"), F.col("near")
    high = lambda key: key.bitwiseAND(F.bitwise_not(low))
    window = lambda i: [F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)]
    keyed = F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
                        lambda word, i: high(F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2))).bitwiseOR(i.cast("long")))
    same_hash = F.transform(
        F.filter(keys, lambda key, i: F.coalesce(high(key) == high(F.get(keys, i + 1)), F.lit(False))
                 | F.coalesce(high(key) == high(F.get(keys, i - 1)), F.lit(False))),
        lambda key: key.bitwiseAND(low).cast("int"))
    spelled = F.sort_array(F.transform(near, lambda i: F.struct(F.array(*window(i)).alias("words"), i.alias("at"))))
    same_words = F.sort_array(F.transform(
        F.filter(F.col("spelled"), lambda x, i: F.coalesce(x["words"] == F.get(F.col("spelled"), i + 1)["words"], F.lit(False))
                 | F.coalesce(x["words"] == F.get(F.col("spelled"), i - 1)["words"], F.lit(False))),
        lambda x: x["at"]))
    covered = F.aggregate(F.transform(F.col("at"), lambda p, i: F.least(F.lit(3), F.coalesce(F.get(F.col("at"), i + 1) - p, F.lit(3)))),
                          F.lit(0).cast("long"), lambda total, x: total + x)
    return (texts.withColumn("low", place_bits).withColumn("keys", F.sort_array(keyed)).withColumn("near", same_hash)
            .withColumn("spelled", spelled).withColumn("at", same_words).withColumn("n_repeat_words", covered)
            .drop("low", "keys", "near", "spelled", "at"))


def measured(texts: DataFrame) -> DataFrame:
    """``texts`` has a ``key`` and a ``text``; returns the key and the measurements of every text.

    The measurements leave through a generator: the optimizer would otherwise
    push a filter on them below their projections and compute them many times.
    """
    without = lambda chars: F.length("text") - F.length(F.translate("text", chars, ""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    rows = (_repeated_words(
        texts.select("key", whole_text().alias("text"))
        .select("key", (F.length("text") - without(BLANKS)).cast("long").alias("word_chars"),
                without(SYMBOLS).cast("long").alias("n_symbols"), lines.alias("lines"), words(F.col("text")).alias("w"))
        .select("key", "word_chars", "n_symbols", "w", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")))
        .select("key", F.size("w").cast("long").alias("n_words"), *MEASURES[1:]))
    return rows.select("key", F.inline(F.array(F.struct(*MEASURES))))


def ledger(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``key`` (a struct of its columns, without the text
    unless asked for), the measurements, and ``failed``.  An absent text has no words."""
    key = F.struct(*[F.col(f"`{c}`") for c in docs.columns if with_text or c != "text"])
    bits = sum((F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())), F.lit(0))
    return measured(docs.select(key.alias("key"), "text")).withColumn("failed", bits)


def passes(policy: str | int) -> Column:
    """Whether a ledger row breaks none of the rules of a policy, named or given as a mask."""
    bits = policy if isinstance(policy, int) else mask(POLICIES[policy])
    return F.col("failed").bitwiseAND(F.lit(bits)) == 0


def ablations(rows: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy: the texts that fail it, and those that would stay if it alone were dropped.

    Rows of the ledger collapse to one count per distinct mask first.
    """
    bits = mask(POLICIES[policy])
    masks = rows.groupBy(F.col("failed").bitwiseAND(F.lit(bits)).alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in POLICIES[policy]]))
    return (masks.select("failed", "count", rules.alias("r"))
            .groupBy("r.rule").agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                                   F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this")))


def document_quality(spark: SparkSession, folder: str, policy: str = "v1") -> DataFrame:
    """Per document: the measurements, whether a base rule fails, and whether the policy keeps it."""
    rows = ledger(documents(spark, folder).select("doc_id", "text"))
    return rows.select("key.doc_id", *MEASURES, (~passes("base")).alias("base_failed"),
                       (passes("base") & passes(policy)).alias("kept"), "failed")


def keep_good_texts(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` that a policy keeps, with their columns as they are."""
    return ledger(docs, with_text=True).where(passes("base") & passes(policy)).select("key.*")
