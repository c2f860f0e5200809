"""BPE encoding that reuses content-defined chunks.

A hash of the bytes before each space decides where a text is cut, so a passage
that many documents share is cut into the same chunks wherever it stands.  A
Python worker keeps the tokens of the chunks it has met, also for its later
tasks; with a byte-level tokenizer, which never joins a word to white space after
it, a new chunk is put together from words met before, and its new words are
encoded in one text with those of other chunks.  Every join of two chunks is then
checked: the words on both sides are encoded together, and where that disagrees
with the chunks' own tokens the chunks are encoded again as one.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.sources.tables import read_table

HASH_BYTES = 12
ID_BYTES = 4
SPACES_PER_CHUNK = 128
CACHED_BYTES = 24 << 20
CACHED_WORDS = 200_000
WORDS_AT_ONCE = 10_000
TEXT_AT_ONCE = 1 << 20
WORDS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")  # tokenizers take \x1c to \x1f for visible, Python does not


def cut_points(text: bytes, spaces_per_chunk: int = SPACES_PER_CHUNK) -> list[int]:
    """Where chunks begin after the first: at spaces after a visible ASCII character, as the bytes before them decide."""
    data = np.frombuffer(text, dtype=np.uint8)
    spaces = np.flatnonzero(data[HASH_BYTES:] == 0x20) + HASH_BYTES
    before = data[spaces - 1]
    spaces = spaces[(before > 0x20) & (before < 0x7F)]
    eights = np.ndarray(max(len(text) - 7, 0), dtype="<u8", buffer=text, strides=(1,))  # from every byte on
    rolling = eights[spaces - HASH_BYTES] * np.uint64(0x9E3779B97F4A7C15) + eights[spaces - 8]
    rolling = rolling * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(32)
    return spaces[rolling % np.uint64(spaces_per_chunk) == 0].tolist()


def joined_as(joint: bytes, left: bytes, right: bytes) -> bool:
    """Whether ``joint``, the tokens of the words around a join, ends ``left`` and begins ``right``."""
    return any(left.endswith(joint[:n]) and right.startswith(joint[n:])
               for n in range(ID_BYTES, min(len(joint), len(left) + ID_BYTES), ID_BYTES))


class ChunkEncoder:
    """Encodes texts chunk by chunk with one tokenizer and remembers the chunks' tokens."""

    def __init__(self, tokenizer_file: str | None = None, tokenizer=None, spaces_per_chunk: int = SPACES_PER_CHUNK,
                 cached_bytes: int = CACHED_BYTES) -> None:
        self.tokenizer = tokenizer or load_tokenizer(tokenizer_file)
        self.spaces_per_chunk, self.cached_bytes = spaces_per_chunk, cached_bytes
        self.stands_for = bytes_of_tokens(self.tokenizer)
        self.widths = np.array([len(b) for b in self.stands_for], dtype=np.int64)
        self.by_word = bool(self.stands_for) and splits_before_spaces(self.tokenizer)
        self.tokens: dict[bytes, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.met_again: set[str] = set()
        self.held = 0

    def encode_alone(self, pieces: list[str]) -> Iterator[bytes]:
        """Token ids of each piece, encoded on its own."""
        for start in range(0, len(pieces), WORDS_AT_ONCE):
            for found in self.tokenizer.encode_batch_fast(pieces[start : start + WORDS_AT_ONCE],
                                                          add_special_tokens=False):
                yield array("I", found.ids).tobytes()

    def encode_together(self, pieces: list[str]) -> Iterable[bytes]:
        """Token ids of each piece; they are encoded as one text, and its tokens dealt out by their widths."""
        found = self.tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0]
        ids = np.array(found.ids, dtype="<u4")
        token_ends = np.cumsum(self.widths[ids])
        piece_ends = np.cumsum([len(p.encode("utf-8")) for p in pieces])
        last = np.searchsorted(token_ends, piece_ends)
        if last[-1] == len(ids) or not np.array_equal(token_ends[last], piece_ends):
            return self.encode_alone(pieces)
        ends, row = ((last + 1) * ID_BYTES).tolist(), ids.tobytes()
        return [row[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def encode_new(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each piece with its token ids, in any order."""
        inner, others = [], []
        for piece in pieces:
            after_word = self.by_word and piece[:1].isspace() and piece[0] not in "\x1c\x1d\x1e\x1f"
            (inner if after_word and not piece[-1].isspace() else others).append(piece)
        for start in range(0, len(inner), WORDS_AT_ONCE):
            row = inner[start : start + WORDS_AT_ONCE]
            yield from zip(row, self.encode_together(row), strict=True)
        yield from zip(others, self.encode_alone(others), strict=True)

    def tokens_of(self, chunks: list[bytes]) -> list[bytes]:
        """The tokens of each chunk; only chunks not met before are encoded, each once."""
        if self.held > self.cached_bytes:
            self.tokens, self.held = {}, 0
        if len(self.words) > CACHED_WORDS:
            kept = self.met_again if len(self.met_again) < CACHED_WORDS / 2 else ()
            self.words, self.met_again = {w: self.words[w] for w in kept}, set()
        new = list({c for c in chunks if c not in self.tokens})
        parts = [WORDS.findall(c.decode("utf-8")) if self.by_word else [c.decode("utf-8")] for c in new]
        needed = set(chain.from_iterable(parts))
        unknown = needed.difference(self.words)
        self.met_again |= needed - unknown
        self.words.update(self.encode_new(list(unknown)))
        for chunk, own in zip(new, parts, strict=True):
            self.tokens[chunk] = b"".join(map(self.words.__getitem__, own))
            self.held += 250 + 3 * len(chunk)
        if not self.by_word:
            self.words = {}
        return [self.tokens[c] for c in chunks]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The tokens of each UTF-8 text, equal to those of encoding it whole."""
        chunks = []
        for text in texts:
            cuts = [0, *cut_points(text, self.spaces_per_chunk), len(text)]
            chunks.append([text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)])
        while True:
            tokens = iter(self.tokens_of([c for parts in chunks for c in parts]))
            encoded = [[next(tokens) for _ in parts] for parts in chunks]
            around = [[(a[max(a.rfind(b" "), 0) :] + b[: b.find(b" ", 1) if b" " in b[1:] else len(b)]).decode("utf-8")
                       for a, b in zip(parts, parts[1:], strict=False)] for parts in chunks]
            joints = dict(self.encode_new(list({j for parts in around for j in parts})))
            agreed = True
            for at, found in enumerate(encoded):
                good = [joined_as(joints[j], a, b) for j, a, b in zip(around[at], found, found[1:], strict=False)]
                if not all(good):
                    agreed, parts = False, chunks[at]
                    merged = [parts[0]]
                    for part, fits in zip(parts[1:], good, strict=True):
                        merged = [*merged, part] if fits else [*merged[:-1], merged[-1] + part]
                    chunks[at] = merged
            if agreed:
                return [np.frombuffer(b"".join(found), dtype="<u4") for found in encoded]

    def decode(self, ids: np.ndarray) -> str:
        """The text that token ids of this encoder stand for, special tokens included."""
        if not self.stands_for:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return b"".join(map(self.stands_for.__getitem__, ids.tolist())).decode("utf-8", "replace")


def bytes_of_tokens(tokenizer) -> list[bytes]:
    """The bytes that each token id stands for, by id; empty unless the tokenizer decodes byte by byte."""
    from tokenizers.decoders import ByteLevel
    from tokenizers.pre_tokenizers import ByteLevel as Letters

    if not isinstance(tokenizer.decoder, ByteLevel):
        return []
    letters = sorted(Letters.alphabet())  # a letter below 256 stands for its own byte, the others for the rest in order
    rest = sorted(set(range(256)).difference(map(ord, letters)))
    byte_of = dict(zip(letters, [ord(c) for c in letters if ord(c) < 256] + rest, strict=True))
    tokens = [tokenizer.id_to_token(i) or "" for i in range(max(tokenizer.get_vocab().values()) + 1)]
    return [bytes(map(byte_of.__getitem__, t)) if byte_of.keys() >= set(t) else t.encode("utf-8") for t in tokens]


def splits_before_spaces(tokenizer) -> bool:
    """Whether white space after a visible character always starts a new piece, so that words can be encoded alone."""
    from tokenizers.pre_tokenizers import ByteLevel

    split = tokenizer.pre_tokenizer
    return (isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
            and tokenizer.normalizer is None
            and not any(t.lstrip or t.rstrip or re.search(r"\s", t.content)
                    for t in tokenizer.get_added_tokens_decoder().values()))


def load_tokenizer(tokenizer_file: str):
    """The tokenizer of a local file, on the calling thread only and with truncation and padding off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def kept_encoder(tokenizer_file: str, changed: int) -> ChunkEncoder:
    """The encoder of a file last ``changed`` then; a Python worker keeps it, with what it has met, between tasks."""
    return ChunkEncoder(tokenizer_file)


def encoded_batch(encoder: ChunkEncoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """The tokens of each text of an Arrow batch, about TEXT_AT_ONCE bytes at a time; null counts as empty."""
    waiting, size = [], 0
    for value in texts:
        waiting.append(value.as_buffer().to_pybytes() if value.is_valid else b"")
        size += len(waiting[-1])
        if size >= TEXT_AT_ONCE:
            yield from encoder.encode(waiting)
            waiting, size = [], 0
    yield from encoder.encode(waiting)


def decode_tokens(ids: Column, tokenizer_file: str) -> Column:
    """The text of ``token_ids`` as ``tokenized`` stores them, special tokens included; null gives null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in batches:
            yield pa.array([tokenizer.decode(np.frombuffer(v.as_buffer(), "<u4").tolist(), skip_special_tokens=False)
                            if v.is_valid else None for v in batch], pa.string())

    return decode(ids)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenized(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, ``n_tokens`` and ``decoded``, the text that the ids decode to.

    ``token_ids`` holds little-endian unsigned 32-bit integers in one binary
    value.  Null texts count as empty.  Columns of these names that ``docs``
    already has are replaced.  ``tokenizer_file`` must be at the same path on
    every executor.
    """

    @F.arrow_udf("struct<token_ids:binary,decoded:string>")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept_encoder(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns)
        for batch in batches:
            ids, texts = [], []
            for tokens in encoded_batch(encoder, batch):
                ids.append(tokens.tobytes())
                texts.append(encoder.decode(tokens))
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(texts, pa.string())],
                                             ["token_ids", "decoded"])

    found = docs.withColumn("token_ids", encode_and_decode(F.col(text_col)))
    return found.withColumn("decoded", F.col("token_ids.decoded")).withColumn(
        "token_ids", F.col("token_ids.token_ids")).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenized(docs, tokenizer_file or default_tokenizer()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
