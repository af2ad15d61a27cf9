"""The corpus pipeline: raw documents in, token ids of a clean, balanced corpus out.

Every stage takes (spark, docs, folder of tables) and returns documents again, the last one
their token ids. A stage's result is written and read again before the next one, so
that a lost executor never costs more than the work of one stage.

All stages take null texts as empty, judge texts of any length whole, treat repeated rows each
on its own unless they say otherwise, and return no rows for an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import mixing, partenum, suffix_array, toxicity
from cohortlens.llm.common import stored, table
from cohortlens.llm.queries import RANK_FILE, tokenized, toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the severity model, learned from the labelled ones, doesn't reject.

    Null and empty texts hold no toxic words and stay; copies of a text share its fate.
    """
    return toxicity.score(docs, toxicity_model(spark, folder)).where("not toxic").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each group of near copies.

    Null and empty texts are nobody's copy and all stay.
    """
    return partenum.without_copies(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the strings of 200 bytes that start anywhere else too.

    Bytes left of a character that was cut in two go as well. Null texts stay null; a text
    that consists of such strings becomes empty, in every document that has it.
    """
    left = suffix_array.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, suffix_array.as_text(F.col("kept"))).otherwise(F.col("row.text"))
    changed = left.select("row", text.alias("text"))
    columns = {"text": F.col("text"), "n_chars": F.when(F.col("text").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType)}
    return changed.select(*[columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of the sources takes it.

    Documents without words cost nothing and are taken by chance. A null source is one of its own.
    """
    mixed = mixing.mix_sources(docs).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Per document its token ids, their number, and digests of them and of the text decoded from them.

    Texts without characters have no ids. A document that the mix took twice is there twice.
    """
    return tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
