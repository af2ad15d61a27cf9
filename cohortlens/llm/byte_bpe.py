"""Byte-level BPE encoding and decoding of texts with a given vocabulary.

Spark splits the texts; in each task DuckDB contracts the distinct words by a
recursive query and puts texts together again by an ordered aggregate.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from cohortlens.llm.tokens import Words, tidy, utf8, word_hashes

#: How the vocabulary's texts are split before merging; \s is Unicode white space.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
    r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
)
#: Bytes of distinct words that one recursive query contracts.
QUERY_BYTES = 1 << 19
#: Memory that a Python worker spends on the ids of words it has met.
KEPT_BYTES = 64 << 20
#: Memory of the DuckDB of a Python worker; beyond it, DuckDB spills.
DATABASE_MEMORY = "128MB"

#: Every round contracts, in each word, the leftmost pair of least rank. If no
#: token of lower rank begins or ends with the pair's token ("safe"), nothing can
#: come between its occurrences, so all of them are contracted in that round; of
#: overlapping ones (a run of one token) every other one, from the left.
CONTRACT_SQL = """
with recursive tokens as (
  select word, pos, token, false as done from pieces
  union all
  select word, pos, token, done from (
    select word, pos, done, if(joins, rank, token) as token, lag(joins) over in_word as swallowed
    from (
      select *, low_at is null as done,
        rank = low_at >> 32 and (safe or pos = low_at & 4294967295) and (
          token <> following
          or (nth - coalesce(max(if(rank is distinct from low_at >> 32, nth, null)) over in_word, 0)) % 2 = 1
        ) as joins
      from (
        select *, min((rank::bigint << 32) | pos) over (partition by word) as low_at
        from (
          select word, pos, token, lead(token) over in_word as following, row_number() over in_word as nth
          from tokens where not done
          window in_word as (partition by word order by pos)
        ) left join merges on token = first and following = second
      )
      window in_word as (partition by word order by pos)
    )
    window in_word as (partition by word order by pos)
  ) where swallowed is not true
)
select word, token from tokens where done order by word, pos
"""

#: The same for words of few bytes. Of overlapping pairs only the leftmost is contracted in
#: a round, which saves finding the runs and costs such words few more rounds.
CONTRACT_SHORT_SQL = """
with recursive tokens as (
  select word, pos, token, false as done from pieces
  union all
  select word, pos, token, done from (
    select word, pos, low_at is null as done, if(joins, rank, token) as token, lag(joins) over in_word as swallowed
    from (
      select *, rank = low_at >> 32 and (safe and token <> following or pos = low_at & 4294967295) as joins
      from (
        select *, min((rank::bigint << 32) | pos) over (partition by word) as low_at
        from (
          select word, pos, token, lead(token) over in_word as following from tokens where not done
          window in_word as (partition by word order by pos)
        ) left join merges on token = first and following = second
      )
    )
    window in_word as (partition by word order by pos)
  ) where swallowed is not true
)
select word, token from tokens where done order by word, pos
"""
#: Most bytes of a short word.
SHORT = 32

DECODE_SQL = """
select doc, string_agg(spelled, '' order by pos) as text
from ids join vocabulary using (token) group by doc order by doc
"""


def _ranks(content: bytes) -> dict[bytes, int]:
    """The rank of each token of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class _Database:
    """A DuckDB of the Python worker's own that holds what one side, encoding or decoding, needs."""

    def __init__(self, table: str, columns: dict):
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": DATABASE_MEMORY})
        self.give("given", columns)
        self.db.execute(f"create table {table} as select * from given")
        self.db.unregister("given")

    def give(self, name: str, columns: dict) -> None:
        self.db.register(name, pa.table(columns))

    @classmethod
    @functools.lru_cache(maxsize=1)
    def of_task(cls, file: str) -> "_Database":
        """The one of this worker, from a rank file that all executors were sent."""
        with open(SparkFiles.get(file), "rb") as ranks:
            return cls(ranks.read())


class Encoder(_Database):
    """The merge table, and the ids of words met before, which are known by a 64-bit hash."""

    def __init__(self, content: bytes):
        ranks = _ranks(content)
        halves = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        edges = ((ranks[part], rank) for t, rank in ranks.items() for i in range(1, len(t)) for part in (t[:i], t[i:]) if part in ranks)
        unsafe = {part for part, rank in edges if rank < part}
        first, second, rank = np.array(halves, dtype=np.int32).reshape(-1, 3).T
        safe = ~np.isin(rank, np.array(sorted(unsafe), dtype=np.int32))
        super().__init__("merges", {"first": first, "second": second, "rank": rank, "safe": safe})
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # ascending
        self.start, self.length = np.zeros(0, np.int32), np.zeros(0, np.int32)  # of each word's ids
        self.ids = np.zeros(0, np.int32)

    def _contract(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words, given where each lies in the data, and how many each has."""
        word = np.repeat(np.arange(len(size), dtype=np.int32), size)
        pos = (np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)).astype(np.int32)
        self.give("pieces", {"word": word, "pos": pos, "token": self.of_byte[data[np.repeat(start, size) + pos]]})
        result = self.db.sql(CONTRACT_SHORT_SQL if size.max() <= SHORT else CONTRACT_SQL).to_arrow_table()
        return result["token"].to_numpy().astype(np.int32), np.bincount(result["word"].to_numpy(), minlength=len(size)).astype(np.int32)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        by_size = np.argsort(size, kind="stable")  # short words together
        hashes, start, size = hashes[by_size], start[by_size], size[by_size]
        short = int(np.searchsorted(size, SHORT, side="right"))
        bounds = [*_slices(size[:short], QUERY_BYTES), *((short + a, short + b) for a, b in _slices(size[short:], QUERY_BYTES))]
        parts = [self._contract(data, start[a:b], size[a:b]) for a, b in bounds]
        ids, length = (np.concatenate(p) for p in zip(*parts))
        every = np.concatenate([self.hashes, hashes])
        order = np.argsort(every, kind="stable")
        begin = len(self.ids) + np.cumsum(length, dtype=np.int32) - length
        self.hashes, self.start = every[order], np.concatenate([self.start, begin])[order]
        self.length, self.ids = np.concatenate([self.length, length])[order], np.concatenate([self.ids, ids])

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some non-empty words, one after the other, and how many each word has."""
        data, offsets = utf8(words)
        hashes = word_hashes(Words(data, offsets, offsets[:-1], offsets[1:], offsets))
        hashes, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if 4 * len(self.ids) + 16 * len(self.hashes) > KEPT_BYTES:
            self._forget()
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if new.any():
            self._learn(hashes[new], data, offsets[first[new]], np.diff(offsets)[first[new]])
        at = np.searchsorted(self.hashes, hashes)[which]
        length = self.length[at].astype(np.int64)
        steps = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length - self.start[at], length)
        return self.ids[steps], length


class Decoder(_Database):
    """What each id spells."""

    def __init__(self, content: bytes):
        ranks = _ranks(content)
        # Bytes are spelled as the characters 0 to 255, since a token may hold part of a character.
        super().__init__("vocabulary", {"token": pa.array(ranks.values(), pa.int32()), "spelled": [t.decode("latin-1") for t in ranks]})

    def decode(self, lengths: np.ndarray, ids: np.ndarray) -> list[bytes]:
        """The bytes of each text, given the ids of all and how many each has."""
        doc = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        self.give("ids", {"doc": doc, "pos": np.arange(len(ids)), "token": ids})
        texts = [b""] * len(lengths)
        for i, text in zip(*self.db.sql(DECODE_SQL).to_arrow_table().to_pydict().values()):
            texts[i] = text.encode("latin-1")
        return texts


def _share(df: DataFrame, ranks_path: str) -> str:
    """Sends the rank file (about 1 MB) to all executors; returns its name there."""
    df.sparkSession.sparkContext.addFile(ranks_path)
    return ranks_path.rsplit("/", 1)[-1]


def _slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Bounds of runs of rows whose sizes add up to about `most`."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, end
        start = end


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", keep_text: bool = True) -> DataFrame:
    """Adds the BPE ids of a text column to each row, as an array of ints.

    Without `keep_text` the ids replace the text, which then needn't pass through Python.
    Null and empty texts have no ids. Any other column is kept as it is, except
    one that has the name of the ids. Repeated rows are encoded each; no rows give no rows.
    """
    file = _share(docs, ranks_path)
    kept = docs.drop(ids)
    carried = [F.col(f"`{c}`") for c in kept.columns if keep_text or c != text]
    split = kept.select(
        F.struct(*carried).alias("row"),
        F.coalesce(F.regexp_extract_all(F.col(text), F.lit(SPLIT), F.lit(0)), F.array().cast("array<string>")).alias("words"),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Encoder.of_task(file)
        for whole in batches:
            counts = pc.list_value_length(whole["words"]).to_numpy(zero_copy_only=False)
            for start, end in _slices(counts + 1, 250_000):
                batch = whole.slice(start, end - start)
                tokens, lengths = vocabulary.encode(batch["words"].flatten())
                ends = np.concatenate([[0], np.cumsum(lengths)])
                bounds = ends[np.concatenate([[0], np.cumsum(counts[start:end])])]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch["row"], lists], names=["row", "ids"])

    schema = split.select("row").schema.add("ids", ArrayType(IntegerType()))
    return split.mapInArrow(tidy(encode_batches), schema).select("row.*", F.col("ids").alias(ids))


def decode(encoded: DataFrame, ranks_path: str, ids: str = "token_ids", into: str = "decoded", keep_ids: bool = True) -> DataFrame:
    """Adds the bytes that a column of ids stands for; none for null or no ids, and no rows for no rows.

    Without `keep_ids` the bytes replace the ids.
    """
    file = _share(encoded, ranks_path)
    kept = encoded.drop(into)
    carried = [F.col(f"`{c}`") for c in kept.columns if keep_ids or c != ids]
    packed = kept.select(F.struct(*carried).alias("row"), F.coalesce(F.col(ids), F.array().cast("array<int>")).alias("ids"))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Decoder.of_task(file)
        for whole in batches:
            counts = pc.list_value_length(whole["ids"]).to_numpy(zero_copy_only=False)
            for start, end in _slices(counts + 1, 250_000):
                batch = whole.slice(start, end - start)
                texts = vocabulary.decode(counts[start:end], batch["ids"].flatten().to_numpy())
                yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.binary())], names=["row", "text"])

    schema = packed.select("row").schema.add("text", BinaryType())
    return packed.mapInArrow(tidy(decode_batches), schema).select("row.*", F.col("text").alias(into))
