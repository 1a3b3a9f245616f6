"""Secrets in documents: exact patterns, and character models for random strings without a label.

Everything here is Spark expressions.  Two Markov models of character pairs, one of random strings
and one of ordinary identifiers, are trained from labelled samples; a long token whose characters are
likelier by the first is taken for a secret.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import keyed_texts, table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
LEAST_VALUE = 12
# Runs are matched whole, so the least length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
SYMBOLS = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
LEAST_RATIO = 0.4
SAMPLE_DOCUMENTS = 400
SPANS = "array<struct<start:int,kind:int,end:int>>"


def with_spans(texts: DataFrame, kind: str, pattern: str, keep=None) -> DataFrame:
    """Adds the column ``kind``: where the pattern matches, as (start, kind, end) in code points.

    The stretches between matches give the offsets: a match starts after all earlier stretches and
    matches.  ``keep`` maps the columns (text, matches) to an array that says which matches count.
    """
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + F.coalesce(x["own"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(x["keep"], F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    found = F.col("_found")
    keep = keep or (lambda text, found: F.transform(found, lambda m: F.lit(True)))
    parts = F.arrays_zip(F.transform(F.split("text", pattern, -1), lambda g: F.length(g)).alias("gap"),
                         F.transform(found, lambda m: F.length(m)).alias("own"),
                         keep(F.col("text"), found).alias("keep"))
    spans = F.when(F.size(found) > 0, F.aggregate(parts, empty, add, lambda done: done["spans"]))
    return (texts.withColumn("_found", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
            .withColumn(kind, F.coalesce(spans, F.array().cast(SPANS))).drop("_found"))


def labelled_samples(docs: DataFrame) -> DataFrame:
    """(text, secret): identifiers made of the words of some documents, and digests of the words.

    At most about ``SAMPLE_DOCUMENTS`` documents, chosen by a hash of their id, give the words.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    word = F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z]{3,}"), F.lit(0))).alias("word")
    words = (keyed_texts(docs).where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= share * (1 << 20))
             .select(word).groupBy("word").count().select("word"))
    digest = F.unhex(F.sha2("word", 256))
    return words.select(F.explode(F.array(
        F.struct(F.col("word").alias("text"), F.lit(False).alias("secret")),
        F.struct(F.concat(F.lower("word"), F.lit("_"), F.lower("word")).alias("text"), F.lit(False).alias("secret")),
        F.struct(F.concat(F.lower("word"), F.initcap("word"), F.lit("-1")).alias("text"), F.lit(False).alias("secret")),
        F.struct(F.base64(digest).alias("text"), F.lit(True).alias("secret")),
        F.struct(F.lower(F.hex(digest)).alias("text"), F.lit(True).alias("secret")),
    )).alias("sample")).select("sample.*")


def pair_ratios(samples: DataFrame) -> list[float]:
    """For each pair of symbols, the log of how much likelier the second follows in random strings.

    Entry a * (number of symbols + 1) + b belongs to the symbols a and b, counted from 1; 0 is any
    other character.  Without samples every ratio is 0.
    """
    symbol = F.transform(F.split("text", ""), lambda c: F.when(c != "", F.instr(F.lit(SYMBOLS), c)))
    pairs = (samples.where(F.length("text") > 1).select("secret", symbol.alias("s"))
             .select("secret", F.explode(F.zip_with(
                 F.slice("s", F.lit(1), F.size("s") - 1), F.slice("s", F.lit(2), F.size("s") - 1),
                 lambda a, b: F.struct(a.alias("a"), b.alias("b")))).alias("pair")))
    n = len(SYMBOLS) + 1
    counts, totals = Counter(), Counter()
    for r in pairs.groupBy("secret", "pair.a", "pair.b").count().collect():  # at most 2 n * n rows
        counts[r.secret, r.a, r.b] += r["count"]
        totals[r.secret, r.a] += r["count"]

    def chance(secret: bool, a: int, b: int) -> float:
        return (counts[secret, a, b] + 0.5) / (totals[secret, a] + 0.5 * n)

    return [math.log(chance(True, a, b) / chance(False, a, b)) if totals else 0.0
            for a in range(n) for b in range(n)]


def mean_ratio(token: Column, ratios: Column) -> Column:
    """The mean log-likelihood ratio over the pairs of a token's characters."""
    n = len(SYMBOLS) + 1
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def add(done: Column, c: Column) -> Column:
        symbol = F.instr(F.lit(SYMBOLS), c)
        own = F.when(done["last"] >= 0, F.get(ratios, done["last"] * n + symbol)).otherwise(0.0)
        return F.struct(symbol.alias("last"), (done["sum"] + own).alias("sum"))

    return F.aggregate(F.split(token, ""), start, add, lambda d: d["sum"]) / (F.length(token) - 1)


def secret_spans(docs: DataFrame, samples: DataFrame) -> DataFrame:
    """Per document: doc_id, n_assign, n_access, n_hex, base_sha256 and spans.

    The counts and the digest (of ``kind:start:end``, comma-joined by start) cover what the patterns
    find; ``spans`` adds the random tokens that overlap none of it.  ``samples`` (text, secret) train
    the character models.  NULL and empty texts have no secrets; repeated rows are read each.
    """
    ratios = F.split(F.lit(" ".join(f"{r:.4f}" for r in pair_ratios(samples))), " ").cast("array<double>")
    found = with_spans(keyed_texts(docs), "assign", ASSIGN, lambda text, _: F.transform(
        F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(1)), lambda v: F.length(v) >= LEAST_VALUE))
    found = with_spans(with_spans(found, "access", ACCESS), "hex", HEX)
    found = with_spans(found, "random", TOKEN, lambda _, tokens: F.transform(
        tokens, lambda t: mean_ratio(t, ratios) >= LEAST_RATIO))
    base = F.array_sort(F.concat("assign", "access", "hex"))
    added = F.filter("random", lambda s: ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return (found.withColumn("base", base).withColumn("every", F.array_sort(F.concat("base", added)))
            .select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
                    F.sha2(written("base"), 256).alias("base_sha256"), written("every").alias("spans")))


def written(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds passwords, keys, digests and other random strings."""
    docs = table(spark, root, "documents")
    return secret_spans(docs, labelled_samples(docs))
