"""Byte-level BPE encoding and decoding with a public rank file.

Each match of the split pattern is encoded by itself: its bytes start as tokens, and the
leftmost pair of lowest rank merges until no pair has a rank. A segment tree over the byte
positions holds the lowest (rank, position) of every range, so the next merge is read at the
root, and a merge changes three leaves: the pair that starts at the merged token, the pair
before it, and the one that vanished. Trees of equal size are kept as rows of one array, so
that one step serves all new words of a batch; words seen before come from a cache.

Ids are held as packed little-endian unsigned 32-bit integers, the layout of token shards.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lapidary.llm.batches import slices, text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.int64(1) << 62
#: Words kept by a worker before its cache starts afresh, and array cells for one group of trees.
CACHED_WORDS, TREE_CELLS = 250_000, 1 << 20


class BytePairCodec:
    """Encodes and decodes texts by the ranks of a ``.tiktoken`` file."""

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN):
        with open(ranks_path, "rb") as f:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = sorted(
            (self.ranks[token[:i]] << 32 | self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        )
        self.pair_keys, self.pair_ranks = (np.array(column, dtype=np.int64) for column in zip(*pairs))
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        return [ids for start, end in slices(texts) for ids in self._encode(texts[start:end])]

    def _encode(self, texts: list[str]) -> list[bytes]:
        split = [self.split(text) for text in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache = {}
        new = list(set().union(*split).difference(self.cache))
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for word in new:
            data = word.encode()
            if data in self.ranks:
                self.cache[word] = self.ranks[data].to_bytes(4, "little")
            else:
                by_size.setdefault((len(data) - 1).bit_length(), []).append((word, data))
        for level, words in by_size.items():
            rows = max(1, TREE_CELLS >> level)
            for i in range(0, len(words), rows):
                part = words[i : i + rows]
                self.cache.update(zip((word for word, _ in part), self._merge([data for _, data in part], 1 << level)))
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, ``NO_PAIR`` where they don't merge (or one is -1)."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == key) & (right >= 0), self.pair_ranks[at], NO_PAIR)

    def _merge(self, words: list[bytes], size: int) -> list[bytes]:
        """Packed ids of words of ``size / 2 + 1`` to ``size`` bytes each; none is a token by itself."""
        n, lengths = len(words), np.array([len(w) for w in words])
        token = np.full((n, size + 1), -1, dtype=np.int64)  # by byte position; -1: no token starts here
        filled = np.arange(size + 1) < lengths[:, None]
        token[filled] = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        after = np.tile(np.minimum(np.arange(1, size + 2), size), (n, 1))
        before = np.tile(np.arange(-1, size), (n, 1))
        shift = size.bit_length()

        def leaf(rank: np.ndarray, position: np.ndarray) -> np.ndarray:
            return np.where(rank == NO_PAIR, NO_PAIR, rank << shift | position)

        tree = np.full((n, 2 * size), NO_PAIR, dtype=np.int64)
        tree[:, size:] = leaf(self._rank(token[:, :-1], token[:, 1:]), np.arange(size))
        for node in range(size - 1, 0, -1) if size < 64 else ():
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        if size >= 64:  # a level at a time
            width = size
            while width > 1:
                tree[:, width // 2 : width] = tree[:, width : 2 * width].reshape(n, -1, 2).min(axis=2)
                width //= 2

        def put(row: np.ndarray, position: np.ndarray, value: np.ndarray) -> None:
            node = position + size
            tree[row, node] = value
            while node[0] > 1:
                tree[row, node >> 1] = np.minimum(tree[row, node], tree[row, node ^ 1])
                node = node >> 1

        row = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(row):
            best = tree[row, 1]
            at = best & ((1 << shift) - 1)
            gone = after[row, at]
            follows = after[row, gone]
            token[row, at] = merged = best >> shift
            token[row, gone] = -1
            after[row, at] = follows
            before[row, follows] = at
            put(row, gone, np.full(len(row), NO_PAIR))
            put(row, at, leaf(self._rank(merged, token[row, follows]), at))
            has_left = before[row, at] >= 0
            if has_left.any():
                r, left = row[has_left], before[row, at][has_left]
                put(r, left, leaf(self._rank(token[r, left], merged[has_left]), left))
            row = row[tree[row, 1] < NO_PAIR]
        live = token >= 0
        packed, ends = token[live].astype("<u4").tobytes(), 4 * np.cumsum(live.sum(axis=1))
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


@lru_cache(maxsize=4)
def codec(ranks_path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
    """The worker's codec for a rank file, loaded once."""
    return BytePairCodec(ranks_path, pattern)


def _with_binary(df: DataFrame, source: str, target: str, convert: Callable[[list], list[bytes]]) -> DataFrame:
    """``df`` with the binary column ``target``, made by ``convert`` from the values of ``source`` in Arrow batches."""
    kept = [i for i, name in enumerate(df.columns) if name != target]
    names = [*(df.columns[i] for i in kept), target]
    read = df.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array(convert(batch.column(read).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), made], names=names)

    return df.mapInArrow(run, T.StructType([*(df.schema[i] for i in kept), T.StructField(target, T.BinaryType())]))


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``df`` with ``ids``: the packed token ids of each whole text, without special tokens.

    A null text gives no ids, like an empty one. An existing column ``ids`` is replaced; all others
    are kept, repeated rows too.
    """
    return _with_binary(df, text, ids, lambda texts: codec(ranks_path, pattern).encode([t or "" for t in texts]))


def decode(df: DataFrame, ranks_path: str, ids: str = "ids", data: str = "decoded") -> DataFrame:
    """``df`` with ``data``: the bytes that the packed ``ids`` stand for; null ids give no bytes."""
    return _with_binary(df, ids, data, lambda packed: [codec(ranks_path).decode(p or b"") for p in packed])


def digests(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``df`` with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` in place of its text, to compare encoders or copies.

    Each text is encoded, decoded again and digested in one pass, so neither ids nor decoded bytes leave the task.
    Null texts count as empty. Existing columns with the names of the new ones are replaced.
    """
    added = T.StructType().add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    kept = [i for i, name in enumerate(df.columns) if name not in {text, *added.names}]
    names, read = [*(df.columns[i] for i in kept), *added.names], df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = codec(ranks_path)
        for part, texts in (piece for batch in batches for piece in text_slices(batch, read)):
            rows = [(len(ids) // 4, sha256(ids).hexdigest(), sha256(model.decode(ids)).hexdigest()) for ids in model.encode(texts)]
            made = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), *made], names=names)

    return df.mapInArrow(run, T.StructType([*(df.schema[i] for i in kept), *added]))


def token_digests(spark, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document.

    ``ranks_path`` defaults to the multilingual ranks in the folder that TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return digests(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), path)
