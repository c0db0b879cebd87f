"""Byte-level BPE encoding and decoding from a rank file.

A text is cut by the vocabulary's split pattern and each piece is encoded on
its own.  The bytes of a piece are read as Latin-1 characters, so an
automaton over the vocabulary finds the longest token at each place.  From the
left the longest token is tried first; it stands only if it is compatible with
the token before it, that is, if no merge across the seam between the two comes
before the merges that built them.  Where nothing fits, the encoder backtracks and never
tries the same position again.  The one sequence whose neighbours are all
compatible is the one that rank-by-rank merging gives, so the ids equal those
of the merge loop in time linear in the piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.characters import Splitter
from tidemark.llm.shared import load, per_worker, tokenizer_file, use_small_batches

#: Split pattern that the rank files of this kind are used with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A vocabulary is sent to every executor; a larger file is refused.
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024

#: Pieces, and neighbours and edges of tokens, that a worker remembers before it starts afresh, and the longest piece remembered.
REMEMBERED_PIECES, REMEMBERED_SEAMS, REMEMBERED_LENGTH = 400_000, 400_000, 64

#: No token is this long; rank files with longer ones are refused.
MAX_TOKEN_BYTES = 1024


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file: one base64 token and its rank per line."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
    if max(map(len, ranks)) >= MAX_TOKEN_BYTES:
        raise ValueError(f"{path} has a token of {MAX_TOKEN_BYTES} bytes or more")
    return ranks


def merge_by_rank(ranks: dict[bytes, int], text: bytes, until: int = 1) -> list[bytes]:
    """Merge neighbouring parts, lowest rank first, until ``until`` are left or no neighbours form a token."""
    parts = [text[i:i + 1] for i in range(len(text))]
    none = len(ranks) + 1
    while len(parts) > until:
        rank, i = min((ranks.get(parts[i] + parts[i + 1], none), i) for i in range(len(parts) - 1))
        if rank == none:
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


class BytePairCodec(dict):
    """Encodes texts to packed ids and back; as a dict it remembers the packed ids of pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.split = Splitter(pattern)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self._fits: dict[tuple[bytes, bytes], bool] = {}
        self._edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}

    def edge_parts(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that lie at the token's left (0) or right (-1) edge while it is merged.

        Each comes with the rank of the merge that ends it; the whole token is never merged on.
        """
        parts = self._edges.get((token, side))
        if parts is None:
            parts, part, ended_by = [], token, len(self.ranks) + 1
            while True:
                parts.append((part, ended_by))
                if len(part) == 1:
                    break
                part, ended_by = merge_by_rank(self.ranks, part, until=2)[side], self.ranks[part]
            self._edges[token, side] = parts
        return parts

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens, side by side, are what merging their bytes gives.

        They are not if two parts that meet at the seam form a token of lower
        rank than the merges that end these parts.  Of equal ranks the merge
        further left comes first.
        """
        known = self._fits.get((left, right))
        if known is None:
            none = len(self.ranks) + 2
            known = self._fits[left, right] = not any(
                (rank := self.ranks.get(a + b, none)) < a_ends and rank <= b_ends
                for a, a_ends in self.edge_parts(left, -1) for b, b_ends in self.edge_parts(right, 0))
        return known

    def longest(self, text: str, piece: bytes, at: int, below: int) -> bytes | None:
        """The longest token at a place that is shorter than ``below`` bytes."""
        for n in range(min(below - 1, self.automaton.longest_prefix(text[at:at + below])), 0, -1):
            if piece[at:at + n] in self.ranks:
                return piece[at:at + n]
        return None

    def encode_piece(self, piece: bytes) -> list[bytes]:
        """The tokens of a piece."""
        text = piece.decode("latin-1")
        tokens: list[bytes] = []
        dead: set[int] = set()
        at, below = 0, MAX_TOKEN_BYTES
        while at < len(piece):
            token = self.longest(text, piece, at, below)
            if token is None:
                dead.add(at)
                below = len(tokens.pop())
                at -= below
            elif at + len(token) in dead or tokens and not self.fits(tokens[-1], token):
                below = len(token)
            else:
                tokens.append(token)
                at, below = at + len(token), MAX_TOKEN_BYTES
        return tokens

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        packed = self.packed.get(raw) or b"".join(map(self.packed.__getitem__, self.encode_piece(raw)))
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        for known in (self._fits, self._edges):
            if len(known) > REMEMBERED_SEAMS:
                known.clear()
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def byte_pair_codec(spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN) -> tuple[Callable[[Column], Column], ...]:
    """Column functions ``(encode, decode, both)`` for one vocabulary.

    ``encode`` turns text into ids packed as little-endian unsigned 32-bit
    integers (the layout of token files), null and empty text into no ids.
    ``decode`` turns packed ids into the text's UTF-8 bytes, null into none.
    ``both`` gives ``ids`` and the bytes ``decoded`` from them in one pass.
    """
    use_small_batches(spark)
    shared = spark.sparkContext.broadcast((read_ranks(rank_file), pattern))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = per_worker(shared, lambda v: BytePairCodec(*v))
        for texts in batches:
            yield pa.array([codec.encode(t.as_py() or "") for t in texts], pa.binary())

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = per_worker(shared, lambda v: BytePairCodec(*v))
        for ids in batches:
            yield pa.array([codec.decode(i.as_py() or b"") for i in ids], pa.binary())

    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = per_worker(shared, lambda v: BytePairCodec(*v))
        for texts in batches:
            ids = [codec.encode(t.as_py() or "") for t in texts]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.binary())], ["ids", "decoded"])

    return encode, decode, both


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with ``ids`` (packed token ids) and ``n_tokens``; columns of these names are replaced."""
    encode, *_ = byte_pair_codec(docs.sparkSession, rank_file)
    return docs.withColumn("ids", encode(F.col("text"))).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def encoded_documents_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, a digest of its ids and a digest of the text decoded from them."""
    *_, both = byte_pair_codec(spark, tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    docs = load(spark, tables_dir, "documents").select("doc_id", both("text").alias("coded")).select("doc_id", "coded.*")
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
