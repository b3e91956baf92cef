"""Prepare a corpus for training: filter, deduplicate, redact, mix and tokenize documents.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; its result is written
as Parquet and read again as the documents of the next stage. All stages but the last return
the columns of documents, with the text and rows that their decisions leave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, mixing, secrets, simhash, toxicity
from tillroll.llm.queries import vocabulary_file
from tillroll.session import stored
from tillroll.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scored below 0.5 by a model learnt from the labelled ones. NULL and empty texts stay."""
    weights = toxicity.train(docs, read_table(spark, sf_dir, "labels"), "toxic")
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("doc")  # so that none is taken for the score
    scored = toxicity.scores(docs.select(others, "text"), weights).where("toxicity < 0.5")
    return scored.select(*["text" if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, with the smallest id, of every group whose fingerprints are within three bits.

    Rows are judged each on its own text: those that share an id or have none are told apart by a
    stored row number. Rows without an id give way to others of their group.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    groups = simhash.near_duplicates(rows.select(place.alias("place"), "doc.text"), id_col="place", shingle=3, max_bits=3)
    return rows.join(groups.select("component.row").distinct(), "row", "left_semi").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential found by [REDACTED]; n_chars follows the new text."""
    return secrets.redact(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 5, 2, 1 in turn. A repeated document keeps its id."""
    mixed = mixing.mix(docs).groupBy("id", "source").agg(F.max("copies").alias("copies")).alias("m")
    here = docs.alias("d").join(mixed, F.col("d.doc_id").eqNullSafe(F.col("m.id")) & F.col("d.source").eqNullSafe(F.col("m.source")))
    taken = here.where("m.copies > 0").select(F.struct("d.*").alias("doc"), F.explode(F.sequence(F.lit(1), "m.copies")).alias("copy"))
    return taken.select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token numbers of every document left: doc_id, source, tokens and n_tokens."""
    encoded = bpe.encode(docs.select("doc_id", "source", "text"), vocabulary_file())
    return encoded.select("doc_id", "source", "tokens", F.size("tokens").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the tokenized corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
