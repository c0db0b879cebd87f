"""Token counts of whole texts by finite-state transducers, without building the tokens.

Two deterministic machines are compiled from a tokenizer file.

The *splitter* reads character classes.  Each transition says where pieces
begin, at most two characters back.  A text is cut into chunks of equal
length; for every chunk the machine is run from all its states at once, which
gives the chunk's map from start state to end state.  A parallel prefix scan
composes the maps, so every chunk knows the state it starts in, and a second
run over all chunks marks the pieces.

The *merger* reads the bytes of a piece.  Its state is the short string of
bytes whose tokens can still change; as soon as no continuation can change the
first of them, it is emitted, and the transition is annotated with the number
of tokens emitted.  Transitions are compiled when first needed.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_pairs import MAX_VOCABULARY_BYTES, BytePairCodec, merge_by_rank
from tidemark.llm.characters import WHITE_SPACE, major_categories
from tidemark.llm.shared import load, per_worker, tokenizer_file

# Character classes: other, letter, number, space, other white space, apostrophe, end of text, and the letters
# of contractions: s t m d complete one at once; re, ve and ll take two.
OTHER, LETTER, NUMBER, SPACE, WHITE, QUOTE, END, ENDING, R, V, L, E = range(12)
# States: what the open piece consists of.  LONE/RUN: one or more white-space characters, ending in a space or
# in another one; QUOTED: an apostrophe that may begin a contraction; QUOTED_R...: with its first letter.
(FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, LONE_SPACE, RUN_SPACE, LONE_WHITE, RUN_WHITE, QUOTED, QUOTED_R, QUOTED_V,
 QUOTED_L) = range(12)
#: Bits of a transition: a piece begins at this character, at the one before, at the one before that.
HERE, BACK = 1, 2

CHUNK = 256
#: Characters per vectorised pass, and pieces remembered by a worker before it starts afresh.
PASS_CHARS, REMEMBERED_PIECES = 1_000_000, 1_000_000


def splitter_step(state: int, kind: int) -> tuple[int, int]:
    """Next state of the splitter and where pieces begin."""
    letter = kind in (LETTER, ENDING, R, V, L, E)
    begins = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SPACE: LONE_SPACE, WHITE: LONE_WHITE,
              QUOTE: QUOTED, END: FRESH}[LETTER if letter else kind]
    joins = IN_OTHERS if kind == QUOTE else begins
    if kind == END:
        # A contraction that was not completed leaves its letter as a piece of its own.
        return FRESH, BACK if state in (QUOTED_R, QUOTED_V, QUOTED_L) else 0
    if (state == IN_LETTERS and letter or state == IN_NUMBERS and kind == NUMBER
            or state == IN_OTHERS and kind in (OTHER, QUOTE)):
        return state, 0
    if state in (LONE_SPACE, RUN_SPACE, LONE_WHITE, RUN_WHITE):
        if kind in (SPACE, WHITE):
            return (RUN_SPACE if kind == SPACE else RUN_WHITE), 0
        return {LONE_SPACE: (joins, 0), RUN_SPACE: (joins, BACK),
                LONE_WHITE: (begins, HERE), RUN_WHITE: (begins, HERE | BACK)}[state]
    if state == QUOTED:
        if kind in (ENDING, R, V, L):
            return {ENDING: FRESH, R: QUOTED_R, V: QUOTED_V, L: QUOTED_L}[kind], 0
        return (IN_OTHERS, 0) if kind in (OTHER, QUOTE) else (begins, HERE)
    if state in (QUOTED_R, QUOTED_V, QUOTED_L):
        if kind == (L if state == QUOTED_L else E):
            return FRESH, 0
        return (IN_LETTERS, BACK) if letter else (begins, HERE | BACK)
    return begins, HERE


class Splitter:
    """The compiled splitter and its chunked, vectorised run."""

    def __init__(self) -> None:
        steps = [[splitter_step(s, k) for k in range(12)] for s in range(12)]
        self.next = np.array([[s for s, _ in row] for row in steps], np.uint8).ravel()
        self.begins = np.array([[b for _, b in row] for row in steps], np.uint8).ravel()
        kinds = np.zeros(0x110000, np.uint8)
        categories = major_categories()
        kinds[categories == ord("L")] = LETTER
        kinds[categories == ord("N")] = NUMBER
        kinds[[ord(c) for c in WHITE_SPACE]] = WHITE
        for chars, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", ENDING), ("r", R), ("v", V), ("l", L), ("e", E)):
            kinds[[ord(c) for c in chars]] = kind
        self.kinds = kinds

    def starts(self, kinds: np.ndarray) -> np.ndarray:
        """Positions where pieces begin in a sequence of character classes."""
        n = len(kinds)
        chunks = np.full(-(-n // CHUNK) * CHUNK, END, np.uint8)
        chunks[:n] = kinds
        columns = np.ascontiguousarray(chunks.reshape(-1, CHUNK).T)
        maps = np.tile(np.arange(12, dtype=np.uint8), (columns.shape[1], 1))
        for column in columns:
            maps = self.next[maps * np.uint8(12) + column[:, None]]
        step = 1
        while step < len(maps):  # after each turn, a map covers twice as many chunks
            maps[step:] = np.take_along_axis(maps[step:], maps[:-step], axis=1)
            step *= 2
        state = np.concatenate(([FRESH], maps[:-1, FRESH])).astype(np.uint8)
        marks = np.empty_like(columns)
        for i, column in enumerate(columns):
            at = state * np.uint8(12) + column
            marks[i] = self.begins[at]
            state = self.next[at]
        marks = marks.T.ravel()[:n]
        begins = (marks & HERE).astype(bool)
        begins[:-1] |= (marks[1:] & BACK).astype(bool)
        return np.flatnonzero(begins)


class Merger(dict):
    """The transducer over a piece's bytes; as a dict it remembers the counts of pieces."""

    #: A state is kept open rather than compare more continuations than this.
    MOST_CONTINUATIONS = 16

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.codec = BytePairCodec(ranks)
        self.tokens = sorted(ranks)
        self.pending, self.number = [b""], {b"": 0}
        self.steps: dict[int, int] = {}
        self.rest: dict[int, int] = {0: 0}
        self._first: dict[bytes, list[bytes]] = {}
        self._settled: dict[tuple[bytes, bytes], bool] = {}

    def first_tokens(self, text: bytes) -> list[bytes]:
        """Every token that can come first when a string beginning with ``text`` is merged."""
        found = self._first.get(text)
        if found is None:
            low, high = bisect_left(self.tokens, text), bisect_left(self.tokens, text + b"\xff" * 8)
            found = self.tokens[low:high]
            for n in range(1, len(text)):
                if text[:n] in self.codec.ranks and any(self.codec.fits(text[:n], t) for t in self.first_tokens(text[n:])):
                    found.append(text[:n])
            self._first[text] = found
        return found

    def settled(self, token: bytes, after: bytes) -> bool:
        """Whether ``token`` stays a token however the piece goes on after ``after``."""
        known = self._settled.get((token, after))
        if known is None:
            following = self.first_tokens(after)
            known = self._settled[token, after] = len(following) <= self.MOST_CONTINUATIONS and all(
                self.codec.fits(token, t) for t in following)
        return known

    def compile_step(self, state: int, byte: int) -> int:
        """The next state and, in the low byte, the number of tokens emitted on the way."""
        text = self.pending[state] + bytes([byte])
        tokens = merge_by_rank(self.codec.ranks, text)
        emitted = 0
        while len(tokens) > 1 and self.settled(tokens[0], text[len(tokens[0]):]) and emitted < 255:
            text = text[len(tokens.pop(0)):]
            emitted += 1
        to = self.number.get(text)
        if to is None:
            to = self.number[text] = len(self.pending)
            self.pending.append(text)
            self.rest[to] = len(tokens)
        step = self.steps[state << 8 | byte] = to << 8 | emitted
        return step

    def __missing__(self, piece: str) -> int:
        state = count = 0
        for byte in piece.encode():
            step = self.steps.get(state << 8 | byte)
            if step is None:
                step = self.compile_step(state, byte)
            state = step >> 8
            count += step & 255
        count += self.rest[state]
        if len(piece) <= 64:
            self[piece] = count
        return count


class TokenCounter:
    def __init__(self, ranks: dict[bytes, int], specials: list[str]):
        self.splitter, self.merger, self.specials = Splitter(), Merger(ranks), specials

    def counts(self, texts: list[str]) -> list[int]:
        """Token counts of texts, passed in groups of about ``PASS_CHARS`` characters."""
        out: list[int] = []
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= PASS_CHARS:
                out += self._counts(group)
                group, size = [], 0
        return out + self._counts(group)

    def _counts(self, texts: list[str]) -> list[int]:
        if not texts:
            return []
        if len(self.merger) > REMEMBERED_PIECES:
            self.merger.clear()
        special = np.zeros(len(texts), np.int64)
        parts, owner = [], []
        for i, text in enumerate(texts):
            own = [text]
            for s in self.specials:
                own = [part for whole in own for part in whole.split(s)]
            special[i] = len(own) - 1
            parts += own
            owner += [i] * len(own)
        joined = "\0".join(parts) + "\0"  # the separators are classed as ends of text
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        kinds = self.splitter.kinds[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
        kinds[ends] = END
        starts = self.splitter.starts(kinds)
        part = np.searchsorted(ends, starts)
        stops = np.minimum(np.append(starts[1:], len(joined)), ends[part])
        merger = self.merger
        counts = [merger[joined[a:b]] for a, b in zip(starts.tolist(), stops.tolist())]
        return (special + np.bincount(np.array(owner)[part], counts, len(texts)).astype(np.int64)).tolist()


def read_merges(path: str) -> tuple[dict[bytes, int], list[str]]:
    """Ranks of byte strings and the special strings of a byte-level BPE tokenizer file."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # The file writes printable Latin-1 bytes as themselves and the others, in order, from U+0100 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    as_bytes = lambda text: bytes(byte[c] for c in text)
    ranks = {bytes([b]): b for b in range(256)}
    for i, pair in enumerate(spec["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        ranks.setdefault(as_bytes(left + right), 256 + i)
    return ranks, [t["content"] for t in spec["added_tokens"]]


def token_counter(spark: SparkSession, tokenizer_json: str) -> Callable[[Column], Column]:
    """A column function giving a text's number of tokens.

    Special strings inside a text count as one token each, as the tokenizer
    library takes them by default.  Null and empty text have no tokens.
    """
    shared = spark.sparkContext.broadcast(read_merges(tokenizer_json))

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = per_worker(shared, lambda v: TokenCounter(*v))
        for texts in batches:
            yield pa.array(counter.counts([t or "" for t in texts.to_pylist()]), pa.int64())

    return count


def token_counts_job(spark: SparkSession, tables_dir: str, limit: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    count = token_counter(spark, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    docs = load(spark, tables_dir, "documents")
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       count("text").alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
