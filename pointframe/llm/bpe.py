"""Byte-level BPE encoding and decoding.

Texts are cut into pieces without a regular expression.  Every code point becomes a symbol (letter,
number, white space, ...), and a small automaton over these symbols says where pieces begin.  Moving
the automaton over a run of text is a function from states to states, and such functions compose in
any grouping, so fixed-length rows of a text are composed side by side in NumPy, rows are then
chained, and each row is replayed from its true first state.  Pieces are merged into tokens by rank and
cached; tokens are gathered from the cache as ragged arrays, and each keeps its byte offset.

The cut equals the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import functools
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pointframe.llm.common import read_table, sha256_hex, slices

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: White space as the pattern's ``\s`` has it.
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Symbols: what a code point is, given its neighbours.
LETTER, NUMBER, OTHER, SHORT, LONG, INNER_SPACE, JOINING_SPACE, LAST_SPACE, BREAK = range(9)
# States: what the piece is that holds the last code point.
IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_SPACE, IN_SPACES, ENDED, ONE_LEFT, TWO_LEFT = range(8)

#: Next state by symbol, where a new piece begins and nothing carries over.
NEXT = np.array([IN_LETTERS, IN_NUMBERS, IN_OTHER, ONE_LEFT, TWO_LEFT, IN_SPACES, AFTER_SPACE, ENDED, ENDED], np.uint8)

ROW = 64
CACHED_PIECES = 250_000
#: Texts are cut together up to this many code points.
CHUNK = 1 << 17


def automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece begins, both by symbol and state."""
    step = np.repeat(NEXT[:, None], 8, axis=1)
    begins = np.ones((9, 8), bool)
    for symbol, state, then in (
        (LETTER, IN_LETTERS, IN_LETTERS),
        (NUMBER, IN_NUMBERS, IN_NUMBERS),
        (LETTER, AFTER_SPACE, IN_LETTERS),
        (NUMBER, AFTER_SPACE, IN_NUMBERS),
        (INNER_SPACE, IN_SPACES, IN_SPACES),
        (LETTER, TWO_LEFT, ONE_LEFT),
        (LETTER, ONE_LEFT, ENDED),
        # An apostrophe starts a contraction only where a piece may start.
        *((s, at, IN_OTHER) for s in (OTHER, SHORT, LONG) for at in (IN_OTHER, AFTER_SPACE)),
    ):
        step[symbol, state], begins[symbol, state] = then, False
    return step, begins


STEP, BEGINS = automaton()


@functools.cache
def kinds() -> np.ndarray:
    """LETTER, NUMBER, OTHER or INNER_SPACE for every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    for c in range(0x110000):
        kind = unicodedata.category(chr(c))[0]
        if kind == "L":
            table[c] = LETTER
        elif kind == "N":
            table[c] = NUMBER
    table[SPACES] = INNER_SPACE
    return table


def symbols(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """The symbols of code points; ``breaks`` marks separators between texts."""
    kind = kinds()[codes]
    kind[breaks] = BREAK
    after = np.append(kind[1:], BREAK)
    last = (kind == INNER_SPACE) & (after != INNER_SPACE) & (after != BREAK)
    out = kind.copy()
    out[last] = LAST_SPACE
    out[last & (codes == 0x20)] = JOINING_SPACE
    at = np.flatnonzero(codes == 0x27)
    if len(at):
        ahead = lambda n: np.where(at + n < len(codes), codes[np.minimum(at + n, len(codes) - 1)], 0)
        one, two = ahead(1), ahead(2)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(at), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        out[at[short]], out[at[long]] = SHORT, LONG
    return out


def piece_starts(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Positions where a piece begins; separators begin one, too."""
    n = len(codes)
    rows = -(-n // ROW)
    grid = np.full(rows * ROW, BREAK, np.uint8)
    grid[:n] = symbols(codes, breaks)
    grid = np.ascontiguousarray(grid.reshape(rows, ROW).T)
    flat, flat_begins = STEP.ravel(), BEGINS.ravel()
    moved = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for symbol in grid:
        moved = flat[(symbol[:, None] * np.uint8(8)) + moved]
    reach = 1
    while reach < rows:  # moved[i] becomes the function of all rows up to i
        moved[reach:] = np.take_along_axis(moved[reach:], moved[:-reach].copy(), axis=1)
        reach *= 2
    state = np.full(rows, ENDED, np.uint8)
    state[1:] = moved[:-1, ENDED]
    begins = np.empty((ROW, rows), bool)
    for k, symbol in enumerate(grid):
        at = symbol * np.uint8(8) + state
        begins[k], state = flat_begins[at], flat[at]
    return np.flatnonzero(begins.T.ravel()[:n])


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the bytes of a piece, always the leftmost pair of lowest rank."""
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    if len(piece) > 200:
        return merge_long(piece, ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [ranks.get(a + b, 1 << 30) for a, b in zip(parts, parts[1:])]
    while pairs and (low := min(pairs)) < 1 << 30:
        i = pairs.index(low)
        parts[i] += parts.pop(i + 1)
        pairs.pop(i)
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], 1 << 30)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], 1 << 30)
    return [ranks[p] for p in parts]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with a heap and linked neighbours, for pieces of any length."""
    from heapq import heapify, heappop, heappush

    n = len(piece)
    end, before, alive = list(range(1, n + 1)), list(range(-1, n - 1)), [True] * n
    pair = lambda i: ranks.get(piece[i : end[end[i]]]) if end[i] < n else None
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        _, i, stop = heappop(heap)
        if not alive[i] or end[i] >= n or end[end[i]] != stop:
            continue
        gone = end[i]
        alive[gone], end[i] = False, stop
        if stop < n:
            before[stop] = i
        for j in (before[i], i):
            if j >= 0 and (r := pair(j)) is not None:
                heappush(heap, (r, j, end[end[j]]))
    return [ranks[piece[i : end[i]]] for i in range(n) if alive[i]]


def ragged(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices ``flat[starts[i]:starts[i] + sizes[i]]``, one after the other."""
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Pieces(dict):
    """The number of each piece met so far; its ids are ``ids[starts[number]:][:sizes[number]]``."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.ids, self.starts, self.sizes = ranks, array("q"), array("q"), array("q")

    def __missing__(self, piece: bytes) -> int:
        ids = merge(piece, self.ranks)
        self.starts.append(len(self.ids))
        self.sizes.append(len(ids))
        self.ids.extend(ids)
        self[piece] = number = len(self.sizes) - 1
        return number


class Vocabulary:
    """Ranks, the bytes and digits of each token, and a cache of merged pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes, self.byte_starts, self.byte_sizes = self.table(tokens)
        self.digits, self.digit_starts, self.digit_sizes = self.table([b",%d" % i for i in range(len(tokens))])
        self.ranks, self.cache = ranks, Pieces(ranks)

    @staticmethod
    def table(items: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, items), np.int64, len(items))
        return np.frombuffer(b"".join(items), np.uint8), np.cumsum(sizes) - sizes, sizes

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many belong to each piece."""
        if len(self.cache) > CACHED_PIECES:
            self.cache = Pieces(self.ranks)
        cache = self.cache
        numbers = np.fromiter(map(cache.__getitem__, pieces), np.int64, len(pieces))
        starts, sizes = np.asarray(cache.starts)[numbers], np.asarray(cache.sizes)[numbers]
        return ragged(np.asarray(cache.ids), starts, sizes), sizes

    def decode(self, ids: np.ndarray) -> bytes:
        return ragged(self.bytes, self.byte_starts[ids], self.byte_sizes[ids]).tobytes()

    def decimal(self, ids: np.ndarray) -> bytes:
        """The ids as decimal numbers, joined by commas."""
        return ragged(self.digits, self.digit_starts[ids], self.digit_sizes[ids]).tobytes()[1:]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        joined = "\0".join(texts) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        breaks = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))) - 1
        starts = piece_starts(codes, breaks)
        widths = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        offsets = np.append(np.cumsum(widths) - widths, widths.sum())
        data = joined.encode("utf-8", "surrogatepass")
        at = offsets[np.append(starts, len(codes))].tolist()
        pieces = [data[a:b] for a, b in zip(at, at[1:])]
        ids, sizes = self.encode_pieces(pieces)
        total = np.append(0, np.cumsum(sizes))
        ends = np.searchsorted(starts, breaks)  # the piece that is the separator
        firsts = np.append(0, ends[:-1] + 1)
        return [ids[total[a] : total[b]] for a, b in zip(firsts, ends)]


@functools.lru_cache(maxsize=2)
def vocabulary(lines: tuple[bytes, ...]) -> Vocabulary:
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def batches(texts: pa.Array) -> Iterator[list[str]]:
    """Runs of texts, none as empty, of about ``CHUNK`` code points; a longer text is a run of its own."""
    run, size = [], 0
    for t in texts.to_pylist():
        run.append(t or "")
        size += len(run[-1])
        if size >= CHUNK:
            yield run
            run, size = [], 0
    if run:
        yield run


def encode(docs: DataFrame, ranks_file: str, text: str = "text", digests: bool = False) -> DataFrame:
    """``docs`` without ``text``, with ``token_ids`` and ``token_offsets`` (the byte where each token starts).

    Null texts count as empty and have no tokens.  With ``digests`` the ids and the text decoded from them
    are returned as ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` instead of the ids.
    Columns of those names are replaced.
    """
    with open(ranks_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(tuple(f.read().splitlines()))
    new = (
        [("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
        if digests
        else [("token_ids", "array<int>"), ("token_offsets", "array<bigint>")]
    )
    others = [c for c in docs.columns if c != text and c not in dict(new)]

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(shared.value)
        for part in slices(parts):
            at = 0
            for texts in batches(part.column(text)):
                ids = vocab.encode(texts)
                if digests:
                    made = [
                        pa.array([len(i) for i in ids], pa.int64()),
                        pa.array([sha256_hex(vocab.decimal(i)) for i in ids]),
                        pa.array([sha256_hex(vocab.decode(i)) for i in ids]),
                    ]
                else:
                    starts = [np.cumsum(vocab.byte_sizes[i]) - vocab.byte_sizes[i] for i in ids]
                    made = [pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())), pa.array(starts, pa.list_(pa.int64()))]
                kept = part.slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*(kept.column(c) for c in others), *made], names=[*others, *(n for n, _ in new)]
                )

    kept = docs.select(*others, text)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema), *(f"{n} {t}" for n, t in new)])
    return kept.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encode(read_table(spark, folder, "documents").select("doc_id", "text"), path, digests=True)
