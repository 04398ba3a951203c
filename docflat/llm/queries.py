"""The operations over the tables of a folder, each a function of ``(spark, folder)``.

Vocabulary files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.llm import bpe, domain_score, html_text, language, near_copies, packing, quality, token_files, toxicity, vector_links, whitening
from docflat.llm.tables import read_table
from docflat.storage import fresh_dir

#: Rows set aside to measure the toxicity model on: it never learns their labels.
HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 4 = 2, false)"
#: Rows set aside to measure the language model on.
LANGUAGE_HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)"
#: Texts that score at least this much are taken for toxic.
TOXIC = 0.3


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract(read_table(spark, folder, "pages"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links at a cosine of 0.9 or above, and its component."""
    return vector_links.vector_links(read_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model that has not seen the labels of held-out rows."""
    docs = read_table(spark, folder, "documents")
    score = toxicity.scorer(spark, toxicity.train(docs, read_table(spark, folder, "labels").where(f"NOT {HELD_OUT}")))
    return docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), score("text").alias("score")).withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of copies and near copies."""
    return near_copies.near_copies(read_table(spark, folder, "documents"))


def closeness_to_good_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like those labelled as good than like all."""
    docs = read_table(spark, folder, "documents")
    return domain_score.score(docs, domain_score.train(docs, read_table(spark, folder, "labels").where("quality = 1")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's ids and the text decoded from them, as digests."""
    file = vocabulary_file("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), file), file)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def written_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to token files, and check them as read back."""
    path = fresh_dir(spark, "token-files")
    token_files.write_tokens(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"), path, end_id=2)
    return token_files.read_checksums(spark, path)


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, the rules it fails and what the current policy decides."""
    ledger = quality.apply_policy(quality.judge(quality.measure(read_table(spark, folder, "documents").select("doc_id", "text"))))
    base = F.col("failed_rules").bitwiseAND(F.lit(quality.mask("base"))) != 0
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), "kept", "failed_rules")


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's language, by automata that have not seen held-out rows."""
    docs = read_table(spark, folder, "documents")
    found = language.identifier(spark, language.train(docs.where(f"NOT {LANGUAGE_HELD_OUT}")))
    return docs.select("doc_id", F.expr(LANGUAGE_HELD_OUT).alias("held_out"), found("text").alias("found")).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the 16 leading components, in fixed-point numbers: 64 steps to one, raised by a million.

    ``deviation`` is the exact squared distance from the mean, times the square of ``n``,
    and null beyond the range of a long.
    """
    finite = "embedding IS NOT NULL AND NOT exists(embedding, c -> c IS NULL OR isnan(c) OR abs(c) = double('inf'))"
    # A generator keeps the conversion from being copied into every expression that reads it.
    rows = read_table(spark, folder, "embeddings").where(finite).selectExpr("vec_id", "inline(array(struct(transform(embedding, c -> CAST(floor(64 * CAST(c AS DOUBLE)) AS BIGINT) + 1000000) AS vector)))")
    model = whitening.fit(rows, 16)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    squares = F.zip_with("vector", F.lit(model.total.tolist()), lambda x, s: (x * model.n - s).cast("decimal(18,0)") * (x * model.n - s).cast("decimal(18,0)"))
    apart = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)")).try_cast("long")
    explained = F.lit((model.variances / model.trace).tolist())
    found = whitening.whiten(rows, model).select("vec_id", apart.alias("deviation"), "whitened")
    spread = found.select("vec_id", "deviation", F.posexplode_outer("whitened").alias("at", "whitened")).where("at IS NOT NULL")
    return spread.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"))
