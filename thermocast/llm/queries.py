"""Ready-to-run jobs over a folder of tables, each with its operator's production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.llm import language_id, learned_partitions, length_histogram, line_dedup, packing, product_search, sentencepieces, simhash, spelling_variants, substring_dedup, url_trust, warc, whitening, wordbpe
from thermocast.llm.tables import table, written
from thermocast.llm.url_trust import Rule
from thermocast.llm.vectors import usable
from thermocast.session import new_run_dir

#: Languages are learned from two thirds of the documents; the rest measures the model.
FOLDS, HELD_OUT = 3, 1
#: Context lengths that models are commonly trained with.
CONTEXT_LIMITS = tuple(1 << k for k in range(9, 18))
URL_RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, with checksums of their ids."""
    pieces = packing.pack(table(spark, folder, "documents"), wordbpe.default_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document after passages of 20 words that occur earlier are taken out."""
    kept = substring_dedup.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by URL rules and by the trust of their hosts."""
    return url_trust.judge_urls(table(spark, folder, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals, truncated totals and quantiles for every context limit."""
    lengths = length_histogram.document_lengths(table(spark, folder, "documents"), wordbpe.default_path())
    return length_histogram.length_histogram(lengths, CONTEXT_LIMITS)


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner products of 1/64 steps."""
    vectors = table(spark, folder, "embeddings").where(usable(F.col("embedding")))
    steps = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double")).alias("vector"))
    found = product_search.top_products(steps.where("vec_id % 20 = 0"), steps, k=20)
    return found.withColumn("score", F.col("score").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, from a model that never saw the held-out third."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT
    model = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    encoded = sentencepieces.encode_and_decode(table(spark, folder, "documents"), sentencepieces.default_path())
    n_tokens = F.when(F.col("token_ids") == "", 0).otherwise(F.length("token_ids") - F.length(F.replace("token_ids", F.lit(","))) + 1)
    return encoded.select("doc_id", n_tokens.cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, looks their URLs up in the index and reports what was read back."""
    pages = table(spark, folder, "pages")
    archive = warc.write_archives(pages, new_run_dir(spark, "archive"))
    read = warc.lookup(spark, archive, pages)
    read = written(read.select("page_id", "record_type", "refers_to", "payload_digest", F.octet_length("payload").cast("long").alias("payload_bytes")), "archived-pages")
    held = read.where("record_type = 'response'").select("payload_digest", "payload_bytes")
    return read.drop("payload_bytes").join(held, "payload_digest").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, its 10 nearest others by Euclidean distance."""
    vectors = table(spark, folder, "embeddings").where(usable(F.col("embedding"), zero=False))
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return learned_partitions.nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def spelling_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the documents with its near words and its commonest form."""
    words = spelling_variants.count_words(table(spark, folder, "documents"))
    return spelling_variants.group_variants(words).select("word", "form", "root", "n", "n_near", "form_n")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 largest whitened components of every embedding, taken in steps of 1/64."""
    vectors = table(spark, folder, "embeddings").where(usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")) + 1_000_000)
    return whitening.whiten(vectors.select("vec_id", steps.alias("vector")), components=32)


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that an earlier one holds."""
    kept = line_dedup.remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("text", 256).alias("kept_sha256"))
