"""Corpus jobs over a folder of tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import byte_bpe, collocations, language_id, mixing, partenum, phrase_automata, simhash, spot_signatures, suffix_array, toxicity, url_filter, vector_search
from cohortlens.llm.common import stored, table

#: The vocabulary used by the token jobs, a file of the tokenizer folder.
RANK_FILE = "byte_bpe_50k.tiktoken"


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document: 5-word runs, Jaccard similarity of 0.8 or more."""
    return partenum.near_duplicates(table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that start anywhere else too."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return suffix_array.remove_repeats(docs, 200).select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def recurring_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 35 words that start anywhere else too."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return phrase_automata.remove_recurring(docs, 35).select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a mix of its first half with the next one, and how alike they are."""
    return spot_signatures.against_next(table(spark, folder, "documents").select("doc_id", "text"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near copies: at most 3 differing bits."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("row.doc_id", digits.alias("fingerprint"), "component_id")


def leading_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix of the sources by weights 1, 2, 3, repeating."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("row.doc_id", "size", "source_size", "target", "taken", "row.source", "copies")


def tokenized(docs: DataFrame, ranks_path: str, keep_ids: bool = False) -> DataFrame:
    """Per document of (doc_id, text): the number of its ids and digests of them and of the bytes decoded from them.

    With `keep_ids` also the ids. They are stored before they are decoded, so that no task
    holds the Python workers of both steps.
    """
    encoded = byte_bpe.encode(docs.select("doc_id", "text"), ranks_path, keep_text=False)
    digests = stored(encoded, "token-ids").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        "token_ids",
    )
    decoded = byte_bpe.decode(digests, ranks_path, keep_ids=keep_ids)
    columns = ["doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")]
    return decoded.select(*columns, *(["token_ids"] if keep_ids else []))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the 50k byte-level vocabulary in $TOKENIZER_DIR and decoded again."""
    return tokenized(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product, of every embedding whose id is divisible by 50."""
    embeddings = table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", vector_search.quantized(F.col("embedding"), 256).alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each crawled page, by its URL alone."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge(pages).select("row.page_id", "host", "path", "rule", "verdict", "block_score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them, by their id's checksum, is never learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("row.doc_id", "row.held_out", F.col("language").alias("lang_pred"), "score", "accepted")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """The severity model learned from the labelled documents of a folder."""
    return toxicity.train(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of every document and whether it counts as toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score(docs, toxicity_model(spark, folder)).select("row.doc_id", "severity", "grade", "toxic")
