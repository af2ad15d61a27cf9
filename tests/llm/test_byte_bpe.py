"""BPE ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import base64
import os
import random

import tiktoken
from pyspark.sql import functions as F

from cohortlens.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def library() -> tiktoken.Encoding:
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_the_library_and_exact_round_trip(spark):
    rng = random.Random(3)
    odd = ["", " ", "  a", "a \n\n b\t", "it's we'll I'D 'tis", "  x\u0085y \x1c z", "naïve Übung 東京タワー 🙂🙂👩‍👩‍👧", "<|endoftext|>"]
    odd += ["a" * 30_000, " " * 5_000 + "x", "ab" * 4_000, "1234567890" * 100, "é́\u0000\r\n", "ＡＢ ½ Ⅷ ٣"]
    odd += ["".join(rng.choice("aeinrst'  \n.é1中") for _ in range(rng.randrange(300))) for _ in range(300)]
    rows = [(i, t, "clash") for i, t in enumerate(odd + [None] + odd[:5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = byte_bpe.encode(docs, RANKS)
    got = byte_bpe.decode(encoded, RANKS).collect()
    bpe = library()
    assert len(got) == len(rows)
    for r in got:
        assert r.token_ids == bpe.encode_ordinary(r.text or ""), repr(r.text)[:80]
        assert bytes(r.decoded) == (r.text or "").encode()


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([], "text string")
    assert byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).count() == 0
    nothing = spark.range(1).select(F.lit(None).cast("array<int>").alias("token_ids"))
    assert bytes(byte_bpe.decode(nothing, RANKS).first().decoded) == b""
