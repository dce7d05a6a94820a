"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of a piece of text need not be found by merging pairs.  Every prefix of the piece has one
encoding, so it has one last token, and that token fixes the rest: take it away and the encoding of a
shorter prefix is left.  A token can end a prefix exactly if it is a suffix of it and stays apart from the
last token of what precedes it, that is, if merging never joins the two across their border.

An automaton with suffix links over the vocabulary lists, for each position, the tokens that end there.
The first that fits is stored as the last token of that prefix, and following these tokens back from the end
gives the ids.  The work grows with the length of a piece, however long it is.

Texts are encoded as a tokenizer file in JSON format says, of kind byte-level BPE without normaliser:
strings of added tokens become their ids, and the rest is cut by ``PIECE`` first.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointframe.llm.common import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: White space as ``\\s`` in ``PIECE`` has it, which ``re`` sees differently.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Latin letters, and what surely ends a run of letters.
LATIN, NO_LETTER = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff", rf"!-@\[-`{{-~{SPACE}"
#: Cuts a text where ``PIECE`` cuts it too: Latin words are pieces, and what else lies between spaces is cut further later.
WORDLIKE = re.compile(
    rf" ?[{LATIN}]++(?=[{NO_LETTER}]|\Z)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

NEVER = 1 << 60
#: Words are kept up to this length; words and pairs of tokens are forgotten when there are this many.
CACHED_LENGTH, CACHED_WORDS, CACHED_PAIRS = 64, 300_000, 600_000
#: Rows are handled together up to about this many bytes of text or ids.
SLICE_BYTES = 1 << 20


def byte_symbols() -> list[str]:
    """The character that stands for each byte in the file: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(rest)) for b in range(0x100)]


class Fitting(dict):
    """Whether two tokens can follow each other, by ``first << 32 | second``, for the pairs asked for so far."""

    def __init__(self, apart: Callable[[int, int], bool]):
        super().__init__()
        self.apart = apart

    def __missing__(self, pair: int) -> bool:
        self[pair] = fit = self.apart(pair >> 32, pair & 0xFFFFFFFF)
        return fit


class Tokenizer(dict):
    """Ids of words, found when first asked for, and the bytes of each id."""

    def __init__(self, spec: str):
        super().__init__()
        spec = json.loads(spec)
        model, symbols = spec["model"], byte_symbols()
        vocab = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if spec["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("only byte-level BPE without normaliser and with plain added tokens is supported")
        self.cut_added = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")

        #: When two neighbours merge, by their ids; what each token was merged from, and when.
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.born = {vocab[s]: -1 for s in symbols}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, token = vocab[left], vocab[right], vocab[left + right]
            if token in self.born or a not in self.born or b not in self.born:
                raise ValueError(f"merge {rank} does not make a new token from older ones")
            self.merges[a, b], self.parts[token], self.born[token] = rank, (a, b), rank

        # A token that merging its own bytes would not give never occurs.
        usable = {t for t, rank in self.born.items() if rank < 0}
        for token, (a, b) in self.parts.items():
            if a in usable and b in usable and self.apart(a, b, self.born[token]):
                usable.add(token)
        value = {s: b for b, s in enumerate(symbols)}
        self.bytes = {t: bytes(value[c] for c in text) for text, t in vocab.items()}
        self.whole = {self.bytes[t].decode("latin-1"): t for t in usable}
        self.sizes = {t: len(text) for text, t in self.whole.items()}
        self.fits, self.ending = Fitting(self.apart), ahocorasick.Automaton()
        for text, token in self.whole.items():
            self.ending.add_word(text, token)
        self.ending.make_automaton()
        self.bytes |= {t: text.encode() for text, t in self.added.items()}

    def apart(self, a: int, b: int, until: int = NEVER) -> bool:
        """Whether ``a`` and ``b``, side by side, are not joined across their border before merge ``until``.

        Time runs backwards: whichever of the two was merged later is taken apart, which leaves the part at the
        border and an earlier time.  Of equal merges the one further left comes first.
        """
        while True:
            if self.merges.get((a, b), NEVER) < until:
                return False
            if self.born[a] > self.born[b]:
                until = self.born[a]
                a = self.parts[a][1]
            elif self.born[b] >= 0:
                until = self.born[b] + 1
                b = self.parts[b][0]
            else:
                return True

    def __missing__(self, word: str) -> tuple[int, ...]:
        pieces = [word] if word.removeprefix(" ").isalpha() else PIECE.findall(word)
        ids = tuple(chain.from_iterable(map(self.encode_piece, pieces)))
        if len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids

    def encode_piece(self, piece: str) -> list[int]:
        data = piece.encode().decode("latin-1")
        if (token := self.whole.get(data)) is not None:
            return [token]
        # last[i] is the last token of the first i + 1 bytes; of the tokens that end there, the longest come first.
        last, done, sizes, fits = [], 0, self.sizes, self.fits
        for end, token in self.ending.iter(data):
            if end == done:
                before = end - sizes[token]
                if before < 0 or fits[last[before] << 32 | token]:
                    last.append(token)
                    done += 1
        ids, at = [], done - 1
        while at >= 0:
            ids.append(last[at])
            at -= sizes[last[at]]
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for added in self.cut_added.finditer(text):
            ids += self.encode_plain(text[at : added.start()])
            ids.append(self.added[added.group()])
            at = added.end()
        return ids + self.encode_plain(text[at:]) if at else self.encode_plain(text)

    def encode_plain(self, text: str) -> list[int]:
        if len(self) > CACHED_WORDS:
            self.clear()
        if len(self.fits) > CACHED_PAIRS:
            self.fits.clear()
        return list(chain.from_iterable(map(self.__getitem__, WORDLIKE.findall(text))))

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def tokenizer(spec: str) -> Tokenizer:
    return Tokenizer(spec)


def slices(part: pa.RecordBatch, column: str, width: int) -> Iterator[pa.RecordBatch]:
    """``part`` in runs of rows whose values in ``column`` take about ``SLICE_BYTES`` at ``width`` bytes an element."""
    values = part.column(column)
    lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    start = size = 0
    for i, n in enumerate(lengths.to_pylist()):
        size += (n or 0) * width
        if size >= SLICE_BYTES:
            yield part.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < part.num_rows:
        yield part.slice(start)


def replace_column(
    df: DataFrame, file: str, old: str, width: int, new: T.StructField, kind: pa.DataType, convert: Callable
) -> DataFrame:
    """``df`` with column ``new`` made from ``old`` by ``convert(tokenizer, values)``; a former ``new`` goes."""
    with open(file, encoding="utf-8") as f:
        spec = df.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in df.columns if c not in (old, new.name)]

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = tokenizer(spec.value)
        for part in parts:
            for rows in slices(part, old, width):
                values = pa.array((convert(made, v) for v in rows.column(old).to_pylist()), kind)
                yield pa.RecordBatch.from_arrays([*map(rows.column, kept), values], names=[*kept, new.name])

    return df.select(*kept, old).mapInArrow(run, T.StructType([*(df.schema[c] for c in kept), new]))


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with its column ``text`` replaced by ``ids``, the token ids of the whole text.

    Null and empty texts have no ids.  Repeated rows stay, other columns pass through, and an existing column
    named like ``ids`` is replaced.
    """
    field = T.StructField(ids, T.ArrayType(T.IntegerType(), False))
    return replace_column(docs, tokenizer_file, text, 1, field, pa.list_(pa.int32()), lambda t, v: t.encode(v or ""))


def decode(tokens: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``tokens`` with its column ``ids`` replaced by ``text``; null counts as no ids and gives an empty text."""
    field = T.StructField(text, T.StringType())
    return replace_column(tokens, tokenizer_file, ids, 4, field, pa.string(), lambda t, v: t.decode(v or []))


def document_token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the number and a digest of its token ids, and a digest of the text decoded from them."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ids = encode(read_table(spark, folder, "documents").select("doc_id", "text"), file)
    counted = ids.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        "token_ids",
    )
    return decode(counted, file).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
