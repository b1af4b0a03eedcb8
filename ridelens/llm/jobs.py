"""The corpus operators as jobs over a folder of tables, with their production parameters."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import (chat, language_model, licenses, mixing, near_copies, negatives, packing, passages, quality, search, toxicity,
                          url_rules)

# Later rules are more specific; the longest that fits decides.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Documents are dealt into five folds by their id; models are judged on the fold they haven't seen.
FOLDS = 5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def fold(doc_id="doc_id") -> Column:
    """Which fifth of the documents an id belongs to."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def tokenizer_file() -> str:
    """The word-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat an earlier document's, with their text."""
    docs = table(spark, folder, "documents")
    found = passages.repeated_passages(docs).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set(F.struct("start", "end", "words", "first_doc_id")).alias("found"))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("_hash"))
    each = docs.select("doc_id", "text").join(found, same).select("doc_id", F.col("text").cast("binary").alias("text"), F.inline("found"))
    passage = F.substring("text", (F.col("start") + 1).cast("int"), (F.col("end") - F.col("start")).cast("int"))
    return each.select("doc_id", "start", "end", "words", "first_doc_id", passage.cast("string").alias("passage"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five closest vectors, by inner product, for every fiftieth embedding."""
    vectors = table(spark, folder, "embeddings").select("vec_id", search.sparse_terms(F.col("embedding")).alias("terms"))
    return search.exact_top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host, path, deciding rule and verdict."""
    judged = url_rules.judge_urls(spark, F.col("url"), URL_RULES).alias("judged")
    return table(spark, folder, "pages").select("page_id", judged).select("page_id", "judged.*")


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")


def read_back(formatted: Column, loss: Column) -> Column:
    """Digests of the turns and of the learned text, both read from the rendered conversation."""
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digests(texts: pd.Series, losses: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, losses):
            turns = chat.read_turns(text)
            learned = "".join(chat.unescape(text[s["start"]:s["start"] + s["length"]]) for s in spans)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            out.append((len(turns), hashlib.sha256(said.encode()).hexdigest(),
                        len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return digests(formatted, loss)


def format_chats(events: DataFrame) -> DataFrame:
    """Rebuild and render the conversations of an event log, and check them by reading them back."""
    rendered = chat.render_chats(chat.fold_events(events))
    return rendered.select("conv_id", read_back("formatted", "loss").alias("r")).select("conv_id", "r.*")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text features of every document and whether it passes the quality rules."""
    return quality.judge_quality(table(spark, folder, "documents")).drop("n_lines")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model, learned from labelled documents outside the held-out fold."""
    return toxicity.fit_toxicity(docs, labels.where(fold() != 0))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic spans of every document."""
    docs = table(spark, folder, "documents")
    model = toxicity_model(docs, table(spark, folder, "labels"))
    judged = docs.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), toxicity.toxicity(model).alias("t"))
    return judged.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.spans")


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model learned from four fifths of them."""
    scored = language_model.score_texts(table(spark, folder, "documents"), fold() != 1)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its group of near copies."""
    groups = near_copies.near_copies(table(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def mine_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth of the labelled embeddings."""
    vectors = embeddings.select("vec_id", "label", search.sparse_terms(F.col("embedding")).alias("terms"))
    return negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes, and where it names them."""
    found = table(spark, folder, "documents").select("doc_id", licenses.license_places().alias("found")).select("doc_id", "found.*")
    named = F.filter("places", lambda p: p.kind == "name")
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places.label)), ",")
    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min("named.start").alias("first_word"),
        F.array_max("named.start").alias("last_word"), labels(F.col("named")).alias("base_labels"),
        labels(F.col("places")).alias("labels"), F.coalesce(F.array_max("places.score"), F.lit(0.0)).alias("score"))
