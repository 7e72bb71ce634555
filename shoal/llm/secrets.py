"""Secrets in texts: known patterns, and strings that look drawn at random.

Patterns find values assigned to a telling name, cloud access keys and long
hexadecimal numbers. Other secrets give themselves away by their characters:
in a Markov model of random strings each character follows the one before it
about evenly, in one of ordinary identifiers it does as in words. A long run
of identifier characters is a secret when the first model explains it better
by a wide margin. Both models are counts of neighbouring characters in
labelled samples.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.sources.tables import read_table

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 12
# Runs are matched as a whole, so the least length can stand in the pattern.
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEXADECIMAL = "[0-9a-f]{16,}"
IDENTIFIER = "[A-Za-z0-9+/_=-]{16,}"
WORD = "[A-Za-z0-9+/_=-]{8,}"
KINDS = ("assign", "access", "hex", "random")

TRAINING_TEXTS = 20_000
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789"
CLASSES = len(ALPHABET) + 1
# A random string must be this many times likelier than an identifier: so much rarer it is in texts.
ODDS = 1e4
# This part of each character's chance is even, for random strings of other alphabets than the samples'.
EVEN = 0.5


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` from left to right: an array of ``start, end, value``, in characters.

    ``pattern`` must not look at what stands around its match.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["0"])
        end = start + F.coalesce(F.length(part["1"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["1"].alias("value"))
        # What follows the last match is a part without one.
        spans = F.when(part["1"].isNull(), so_far["spans"]).otherwise(F.concat(so_far["spans"], F.array(span)))
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])


def _assigned(text: Column) -> Column:
    return F.filter(located(text, ASSIGNED), lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 2)) >= ASSIGNED_LENGTH)


def _classes(value: Column) -> Column:
    """The place of each character in the alphabet, upper case like lower case; 0 for all others."""
    return F.transform(F.split(F.lower(value), ""), lambda c: F.instr(F.lit(ALPHABET), c))


def _steps(value: Column) -> Column:
    """A number for each two neighbouring characters."""
    classes = _classes(value)
    # The last character has none after it.
    return F.array_compact(F.zip_with(classes, F.slice(classes, F.lit(2), F.length(value)), lambda a, b: a * CLASSES + b))


def labelled_strings(docs: DataFrame, text_col: str = "text", most: int = TRAINING_TEXTS) -> DataFrame:
    """Samples to learn from, ``value, secret``: what the patterns find in texts, and the other long words there.

    About ``most`` texts are used, chosen evenly by a hash, or all if there are
    fewer. Each string counts once, however often it is repeated.
    """
    share = min(1.0, most / max(1, docs.count()))
    some = docs.select(F.col(text_col).alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    values = F.concat(
        F.transform(_assigned(F.col("text")), lambda s: F.regexp_extract(s["value"], ASSIGNED, 2)),
        F.regexp_extract_all("text", F.lit(ACCESS_KEY), F.lit(0)), F.regexp_extract_all("text", F.lit(HEXADECIMAL), F.lit(0)))
    found = some.select(values.alias("secrets"), F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    both = F.array(F.struct(F.lit(True).alias("secret"), F.col("secrets").alias("values")),
                   F.struct(F.lit(False).alias("secret"), F.array_except("words", "secrets").alias("values")))
    return found.select(F.inline(both)).select(F.explode("values").alias("value"), "secret").distinct()


def train(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each two neighbouring characters, from ``value, secret`` of labelled strings.

    Each model has as many numbers as the alphabet has pairs. Without samples
    of a kind all characters are equally likely in its model.
    """
    steps = samples.where("value is not null and secret is not null").select("secret", F.explode(_steps(F.col("value"))).alias("step"))
    count = {(r["secret"], r["step"]): r["count"] for r in steps.groupBy("secret", "step").count().collect()}

    def chance(secret: bool, a: int, b: int) -> float:
        total = sum(count.get((secret, a * CLASSES + c), 0) for c in range(CLASSES))
        learned = (count.get((secret, a * CLASSES + b), 0) + 0.5) / (total + 0.5 * CLASSES)
        return EVEN / CLASSES + (1 - EVEN) * learned if secret else learned

    return [log(chance(True, a, b) / chance(False, a, b)) for a in range(CLASSES) for b in range(CLASSES)]


def likelihood_ratio(value: Column, model: list[float]) -> Column:
    """The logarithm of how many times likelier ``value`` is as a random string than as an identifier."""
    table = F.lit(model)
    return F.aggregate(_steps(value), F.lit(0.0), lambda total, step: total + F.get(table, step))


def find_secrets(docs: DataFrame, model: list[float], id_col: str = "doc_id", text_col: str = "text", odds: float = ODDS) -> DataFrame:
    """The secrets of each text: ``doc_id, secrets``, an array of ``start, kind, end, value`` in order.

    ``kind`` is a place in ``KINDS``. Offsets count characters; the end is the
    first one after the secret. Spans of different kinds may overlap, but a
    random string that ends where a pattern's span ends is that secret and
    not listed again. Null and empty texts have none; each row gives one row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def of_kind(spans: Column, kind: str) -> Column:
        number = F.lit(KINDS.index(kind)).alias("kind")
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), number, s["end"].alias("end"), s["value"].alias("value")))

    known = F.concat(of_kind(_assigned(F.col("text")), "assign"), of_kind(located(F.col("text"), ACCESS_KEY), "access"),
                     of_kind(located(F.col("text"), HEXADECIMAL), "hex"))
    random = F.filter(of_kind(located(F.col("text"), IDENTIFIER), "random"), lambda s: likelihood_ratio(s["value"], model) >= log(odds))
    found = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select("doc_id", known.alias("known"), random.alias("random"))
    new = F.filter("random", lambda s: ~F.array_contains(F.col("known.end"), s["end"]))
    return found.select("doc_id", F.array_sort(F.concat("known", new)).alias("secrets"))


def listed(secrets: Column) -> Column:
    """Secrets as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets of every document, by pattern and by character models learned from the documents."""
    docs = read_table(spark, base_dir, "documents")
    found = find_secrets(docs, train(labelled_strings(docs)))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != KINDS.index("random"))
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
