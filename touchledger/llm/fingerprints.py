"""Document fingerprints by consistent weighted sampling.

A text is the set of its lower-cased words, weighted by how often they occur.
For each sample number, a word draws a step ``r`` and a rate ``c``, both
Gamma(2, 1) distributed, and an offset ``b``; its weight w is rounded down to
the grid ``exp(r * (t - b))`` with whole ``t``, and the word with the lowest
``c / exp(r * (t - b + 1))`` is the sample.  Two texts draw the same sample with
a chance equal to their generalised Jaccard similarity (the sum of lower
weights over the sum of higher ones), so the share of equal samples estimates
it.

A Gamma(2, 1) number is minus the logarithm of a product of two uniform ones,
u and v, and log u / log(uv) is then uniform and independent of it.  With
r = -log(uv) and b = log u / log(uv) the value to minimise becomes
``c * v * (uv) ** t`` with ``t = floor((log w - log u) / r)``, which is 0 for the
many words that occur once.

Everything is built-in column functions: one explode into words, a count per
document and word, and one minimum per sample number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.sources.sinks import ensure_checkpoint_dir

SAMPLES = 32

# Bytes between words: tab, line feed, vertical tab, form feed, carriage return.
BLANKS = "\t\n\x0b\x0c\r"


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """``width`` bits of a hash as a number between 0 and 1, both excluded."""
    part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1))
    return (part.cast("double") + F.lit(0.5)) * F.lit(1.0 / (1 << width))


def _sample(bits: Column, log_weight: Column) -> Column:
    """A word's place in one sample, as a long: the value to minimise above, a 16-bit code of word and ``t`` below."""
    u, v = _uniform(bits, 0, 12), _uniform(bits, 12, 12)
    t = F.when(log_weight > 0, F.floor((log_weight - F.log(u)) / -F.log(u * v))).otherwise(F.lit(0).cast("long"))
    value = -F.log(_uniform(bits, 24, 20) * _uniform(bits, 44, 20)) * v
    value = F.when(t > 0, value * F.pow(u * v, t)).otherwise(value)
    code = (F.shiftrightunsigned(bits, 17) + t * F.lit(40503)).bitwiseAND(F.lit(0xFFFF))
    return F.shiftleft((value * F.lit(float(1 << 41))).cast("long"), 16).bitwiseOR(code)


def sample_words(texts: DataFrame, keys: list[str], text: str, samples: int = SAMPLES) -> DataFrame:
    """``keys, codes``: the sample codes of each text that has a word.

    When ``texts`` is already partitioned by a subset of ``keys``, nothing is
    shuffled.
    """
    words = F.split(F.translate(F.lower(F.col(text)), BLANKS, " " * len(BLANKS)), " ")
    each = texts.select(*keys, F.explode(words).alias("word")).where("word != ''")
    counts = each.groupBy(*keys, F.xxhash64("word").alias("word")).agg(F.log(F.count(F.lit(1))).alias("log_weight"))
    drawn = counts.select(*keys, "log_weight", *[F.xxhash64("word", F.lit(i)).alias(f"h{i}") for i in range(samples)])
    lowest = drawn.groupBy(*keys).agg(*[F.min(_sample(F.col(f"h{i}"), F.col("log_weight"))).alias(f"s{i}") for i in range(samples)])
    codes = F.array(*[F.col(f"s{i}").bitwiseAND(F.lit(0xFFFF)).cast("int") for i in range(samples)])
    return lowest.select(*keys, codes.alias("codes"))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of equal samples; texts without words are like each other and unlike all others."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(samples))
    return F.when(a.isNull() & b.isNull(), F.lit(1.0)).when(a.isNull() | b.isNull(), F.lit(0.0)).otherwise(equal)


def as_text(codes: Column) -> Column:
    """The codes as one string of hexadecimal digits; empty for a text without words."""
    return F.coalesce(F.array_join(F.transform(codes, lambda c: F.lpad(F.lower(F.hex(c)), 4, "0")), ""), F.lit(""))


def fingerprint_documents(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """``doc_id, fingerprint`` of every document with a ``text``; a null text counts as empty."""
    codes = sample_words(docs.select("doc_id", "text"), ["doc_id"], "text", samples)
    return docs.select("doc_id").join(codes, "doc_id", "left").select("doc_id", as_text(F.col("codes")).alias("fingerprint"))


def next_in_order(ids: DataFrame, column: str) -> DataFrame:
    """``ids`` with ``next``: the next lower value of ``column``, and for the lowest the highest.

    The values are range-partitioned and that layout is checkpointed; only one
    row per partition is looked at across partitions.
    """
    spark = ids.sparkSession
    ensure_checkpoint_dir(spark)
    order = F.col(column).desc()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = ids.repartitionByRange(parts, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    tops = laid.groupBy("_part").agg(F.max(column).alias("top"))
    every = Window.orderBy("_part")
    after = tops.select(
        "_part",
        F.coalesce(F.lead("top").over(every), F.max("top").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("after"),
    )
    below = F.lead(column).over(Window.partitionBy("_part").orderBy(order))
    return laid.withColumn("next", below).join(after, "_part").withColumn("next", F.coalesce("next", "after")).drop("_part", "after")


def compare_edited(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """How fingerprints hold up against an edit: every text beside itself with its last third replaced.

    The last ``floor(n_chars / 3)`` code points of each text give way to the
    first as many (or all) of the next document's, going down the ids and from
    the lowest to the highest.  Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``; ``near_next`` is
    the likeness to the next document.  Null texts count as empty.  ``doc_id``
    is the key: rows without one are left out, and of repeated rows of one id
    the one with the smallest text counts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.coalesce("text", F.lit(""))).alias("text"))
    order = next_in_order(texts.select("doc_id", F.length("text").alias("n_chars")), "doc_id")
    heads = order.select(F.col("doc_id").alias("for_id"), F.col("next").alias("doc_id"), (F.col("n_chars") / 3).cast("int").alias("cut"))
    heads = texts.join(heads, "doc_id").select(F.col("for_id").alias("doc_id"), F.expr("left(text, cut)").alias("head"))
    pairs = texts.join(heads, "doc_id").withColumn("n_chars", F.length("text"))
    edited = pairs.select(
        "doc_id", "n_chars", "text", F.concat(F.expr("left(text, n_chars - cast(n_chars / 3 as int))"), "head").alias("edited")
    )
    both = edited.select("doc_id", F.posexplode(F.array("text", "edited")).alias("new", "text"))
    codes = sample_words(both, ["doc_id", "new"], "text", samples)
    codes = codes.groupBy("doc_id").agg(F.max(F.when(F.col("new") == 0, F.col("codes"))).alias("own"), F.max(F.when(F.col("new") == 1, F.col("codes"))).alias("changed"))
    prints = edited.select("doc_id", F.col("n_chars").cast("long"), F.sha2("edited", 256).alias("edited_sha256")).join(codes, "doc_id", "left").checkpoint()
    following = order.select("doc_id", "next").join(prints.select(F.col("doc_id").alias("next"), F.col("own").alias("other")), "next").select("doc_id", "other")
    return prints.join(following, "doc_id").select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed"), samples).alias("near_edited"),
        likeness(F.col("own"), F.col("other"), samples).alias("near_next"),
    )
