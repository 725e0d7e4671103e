"""Packing documents into training sequences of fixed length by the sum-of-squares rule.

Documents become pieces of at most ``capacity`` tokens. A piece goes where the sum, over all
residual gaps, of the squared number of open sequences with that gap becomes smallest; this
keeps gaps of many sizes open, so later pieces find a fitting one. The state is a count per
gap, whatever the number of pieces. Pieces are dealt into groups of bounded expected size by a
hash, each group is packed by itself, and every group fills its sequences but for the last few.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapidary.llm.batches import SLICE_CHARS, slices, text_slices
from lapidary.session import ensure_checkpoint_dir

#: Pieces in one packing group on average, and words that a worker remembers before it starts afresh.
GROUP_PIECES, CACHED_WORDS = 200_000, 250_000
#: A control character that makes one token by itself, and how many words are encoded in one text.
MARK, JOINED_WORDS = "\x01", 256


class WordTokenizer:
    """A ``tokenizers`` model that never joins text across white space, with a cache by word."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True  # their strings in a text are ordinary text
        (self.mark_id,) = self.model.encode(MARK, add_special_tokens=False).ids
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed little-endian unsigned 32-bit ids of each text, without special tokens."""
        return [ids for start, end in slices(texts, 2 * SLICE_CHARS) for ids in self._encode(texts[start:end])]

    def _encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache = {}
        new = list(set().union(*split).difference(self.cache))
        plain = [word for word in new if MARK not in word]
        self._learn([plain[i : i + JOINED_WORDS] for i in range(0, len(plain), JOINED_WORDS)])
        self._learn([[word] for word in new if MARK in word])
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]

    def _learn(self, groups: list[list[str]]) -> None:
        """Encodes each group as one text, its words set apart by ``MARK``: far fewer calls than one a word."""
        texts = [f" {MARK} ".join(words) for words in groups]
        for words, encoding in zip(groups, self.model.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoding.ids, dtype="<u4")
            marks = np.flatnonzero(ids == self.mark_id).tolist() if len(words) > 1 else []
            data = ids.tobytes()
            for word, start, end in zip(words, [0, *(i + 1 for i in marks)], [*marks, len(ids)]):
                self.cache[word] = data[4 * start : 4 * end]


@lru_cache(maxsize=4)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(df: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, text: str = "text") -> DataFrame:
    """One row per piece: the columns of ``df`` but ``text``, then ``piece``, ``start``, ``length`` and packed ``ids``.

    A document's ids are those of its whole text, then ``end_id``; a null or empty text has the end
    alone. Only documents longer than ``capacity`` are cut, and only their last piece may be shorter.
    Columns of ``df`` with the names of the new ones are replaced.
    """
    added = T.StructType().add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    kept = [i for i, name in enumerate(df.columns) if name not in {text, *added.names}]
    names = [*(df.columns[i] for i in kept), *added.names]
    read, end, step = df.columns.index(text), end_id.to_bytes(4, "little"), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in (piece for batch in batches for piece in text_slices(batch, read)):
            ids = [x + end for x in word_tokenizer(tokenizer_path).encode(texts)]
            cuts = [(row, k, at) for row, x in enumerate(ids) for k, at in enumerate(range(0, len(x), step))]
            data = [ids[row][at : at + step] for row, _, at in cuts]
            rows = pa.array([row for row, _, _ in cuts], pa.int64())
            columns = [
                *(part.column(i).take(rows) for i in kept),
                pa.array([k for _, k, _ in cuts], pa.int32()),
                pa.array([at // 4 for _, _, at in cuts], pa.int64()),
                pa.array([len(x) // 4 for x in data], pa.int64()),
                pa.array(data, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return df.mapInArrow(run, T.StructType([*(df.schema[i] for i in kept), *added]))


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; longest pieces are placed first.

    ``lengths`` lie between 1 and ``capacity``. Among equal sums the smallest gap wins.
    """
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    count = np.zeros(capacity + 1, dtype=np.int64)  # open sequences by gap; one that is full has none
    open_by_gap: dict[int, list[int]] = {}
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        gaps = np.flatnonzero(count[size:]) + size
        # squares change by 1 - 2 * count at the old gap and by 1 + 2 * count at the new one
        fresh = 1 + 2 * count[capacity - size] if size < capacity else 0
        gap = capacity
        if len(gaps):
            change = 1 - 2 * count[gaps] + np.where(gaps > size, 1 + 2 * count[gaps - size], 0)
            best = int(np.argmin(change))
            if change[best] <= fresh:
                gap = int(gaps[best])
        if gap == capacity:
            number, used = used, used + 1
        else:
            number = open_by_gap[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            open_by_gap.setdefault(gap - size, []).append(number)
            count[gap - size] += 1
    return sequence, offset


def pack(df: DataFrame, capacity: int = 4096, length: str = "length", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``df`` with ``sequence_id`` and ``offset``: where each piece lies; offsets in a sequence leave no gap.

    Lengths must lie between 1 and ``capacity``. Rows are dealt by their own hash, repeated rows too,
    so a key held by many rows doesn't burden one group. Existing columns of the new names are replaced.
    """
    df = df.drop("sequence_id", "offset")
    schema = T.StructType([*df.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    groups = -(-df.count() // group_pieces) or 1

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place(rows[length].to_numpy(), capacity)
        return rows.drop(columns="_group").assign(sequence_id=(np.int64(key[0]) << 32) + sequence, offset=offset)

    dealt = df.withColumn("_group", F.pmod(F.xxhash64(*df.columns), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(run, schema)


def pack_documents(spark, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Packing plan of all documents into sequences of 4,096 tokens, with a checksum of each piece's ids.

    ``tokenizer_path`` defaults to the word tokenizer in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return plan(token_pieces(docs, path))


def plan(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Packs pieces by their lengths; their ids stay behind as a checksum, so that no token is shuffled."""
    ensure_checkpoint_dir(pieces.sparkSession)
    sizes = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").checkpoint()  # counted, then packed
    return pack(sizes, capacity)
