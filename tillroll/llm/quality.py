"""Quality rules for documents, with a verdict on the whole host a document comes from.

Each document is measured on its own text. The share of a host's documents that fail a rule
is then shrunk towards the share over all hosts with a beta prior fitted to the hosts, so a
host with few documents is not condemned by one bad page; a host whose shrunk share is too
high loses all its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import configure, stored

WHITE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
# A document fails a rule where its condition holds. The first two also reject it by itself.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "same_lines": "3 * n_dup_lines > n_lines",
}
OWN_RULES = ("short", "repetitive")
WORST_SHARE = 0.5


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its measures: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    NULL and empty texts measure 0 throughout. Windows are compared by a 64-bit hash of their words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rest = [c for c in docs.columns if c != text_col]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    words = docs.select(*rest, F.array_remove(F.split(text, WHITE), "").alias("words"),
                        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"), lines.alias("lines"))
    n = F.size("words")
    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(
        F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))).otherwise(F.array().cast("array<bigint>"))
    hashed = words.select(
        *rest, "n_symbols", n.cast("long").alias("n_words"), F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), windows.alias("windows"))
    return hashed.withColumn("n_repeat_words", F.expr("""
        CASE WHEN size(array_distinct(windows)) = size(windows) THEN 0L ELSE
          cast(size(array_distinct(flatten(transform(
            transform(array(array_sort(transform(windows, (h, i) -> struct(h, i)))), s ->
              filter(s, (x, k) -> x.h = get(s, k - 1).h OR x.h = get(s, k + 1).h))[0],
            x -> array(x.i, x.i + 1, x.i + 2))))) AS bigint) END""")).drop("windows")


def host_rates(measured: DataFrame, host: str, rules: dict[str, str] = RULES) -> DataFrame:
    """Return one row per host: documents, and the shrunk share of failures of every rule.

    The beta prior takes its mean from all documents and its strength from how much the hosts'
    shares differ beyond chance. NULL is a host of its own.
    """
    fails = [F.sum(F.expr(f"CASE WHEN {c} THEN 1 ELSE 0 END")).alias(f"fails_{r}") for r, c in rules.items()]
    hosts = measured.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("documents"), *fails)
    n = F.col("documents")
    priors = hosts.agg(*[x for r in rules for x in (
        (F.sum(f"fails_{r}") / F.sum(n)).alias(f"mean_{r}"), F.sum(n * F.pow(F.col(f"fails_{r}") / n, 2)).alias(f"square_{r}"))],
        F.sum(n).alias("total"), F.count("*").alias("hosts")).first()
    shrunk = []
    for r in rules:
        mean, total = priors[f"mean_{r}"] or 0.0, priors["total"] or 1
        chance = mean * (1 - mean)
        # variance of the hosts' shares, weighted by documents, less what drawing documents explains
        between = (priors[f"square_{r}"] or 0.0) / total - mean * mean - chance * priors["hosts"] / total
        strength = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
        shrunk.append(((F.col(f"fails_{r}") + mean * strength) / (n + strength)).alias(f"rate_{r}"))
    return hosts.select("host", "documents", *shrunk)


def judge(docs: DataFrame, host: str, id_col: str = "doc_id", text_col: str = "text", rules: dict[str, str] = RULES,
          own_rules: tuple[str, ...] = OWN_RULES, worst_share: float = WORST_SHARE) -> DataFrame:
    """Return one row per document: id, host, the measures, failed (by an own rule), host_failed and kept.

    kept is true if neither the document fails one of ``own_rules`` nor its host has a shrunk
    failure share of any rule above ``worst_share``.
    """
    configure(docs.sparkSession)
    measured = stored(text_measures(docs.select(F.col(id_col).alias("id"), F.col(host).alias("host"),
                                                F.col(text_col).alias("text"))), "measures")
    rates = host_rates(measured, "host", rules)
    verdict = rates.select(F.col("host").alias("judged"), (F.greatest(F.lit(0.0), *[F.col(f"rate_{r}") for r in rules]) > worst_share).alias("host_failed"))
    failed = F.expr(" OR ".join(f"({rules[r]})" for r in own_rules) or "false")
    return (measured.join(verdict, F.col("host").eqNullSafe(F.col("judged")), "left").drop("judged")
            .withColumn("failed", failed).withColumn("kept", ~F.col("failed") & ~F.col("host_failed")))
