"""Byte-pair encoding by backtracking, and decoding through an offset table.

The encoder takes the longest vocabulary entry at a position, as found by one Aho-Corasick
pass, and accepts it when byte-pair merging would keep the boundary to the token before it;
otherwise it tries the next shorter entry or steps back. Each position is left at most once,
so the time is linear, and the tokens are exactly those of the merge rules.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playvalue.llm.text import row_parts

#: Unicode white space, which ends a word.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words with the single space before them, or runs of white space. Every boundary of
#: PIECES at white space is a boundary here, so each match can be encoded on its own.
CHUNKS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: The published split pattern of byte-level vocabularies.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Chunks remembered by a task, and the longest that is; beyond these a chunk is encoded anew.
CACHE_CHUNKS, CACHE_CHARS = 400_000, 64


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class KnownChunks(dict):
    """Token ids of the strings met so far; a new one is encoded when it is looked up."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(chunk)
        if len(chunk) <= CACHE_CHARS:
            if len(self) >= CACHE_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids


class BytePairEncoder:
    """Encodes and decodes with a byte-level vocabulary file of the tokenizers library."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        vocab = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile(
            "(" + "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")"
        ) if self.special else None

        # Tokens are handled by their rank: single bytes first, then merges in their order.
        order = sorted((t for t in vocab if len(t) == 1), key=vocab.get)
        rank = {t: r for r, t in enumerate(order)}
        self.left, self.right, self.merged = list(range(len(order))), list(range(len(order))), {}
        for pair in spec["model"]["merges"]:
            a, b = (bytes(letters[c] for c in part) for part in (pair if isinstance(pair, list) else pair.split(" ")))
            self.merged.setdefault((rank[a], rank[b]), len(order))
            if a + b not in rank:
                rank[a + b] = len(order)
            order.append(a + b)
            self.left.append(rank[a])
            self.right.append(rank[b])
        self.packed = [vocab[t].to_bytes(4, "little") for t in order]
        self.size = [len(t) for t in order]
        self.shorter = [next((rank[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in rank), -1) for t in order]
        self.matcher = ahocorasick.Automaton()
        for token, r in rank.items():
            self.matcher.add_word(token.decode("latin-1"), r)
        self.matcher.make_automaton()
        self.fits = lru_cache(maxsize=1 << 18)(self._fits)
        self.known = KnownChunks(self.encode_chunk)
        self.known_pieces = KnownChunks(self.encode_piece)

        table = {i: t for t, i in vocab.items()} | {i: s.encode() for s, i in self.special.items()}
        spans = [len(table.get(i, b"")) for i in range(max(table) + 1)]
        self.token_bytes = np.frombuffer(b"".join(table.get(i, b"") for i in range(len(spans))), np.uint8)
        self.token_ends = np.concatenate(([0], np.cumsum(spans)))

    def _fits(self, before: int, after: int) -> bool:
        """Whether merging leaves these two neighbouring tokens apart.

        Undo the later of the merges that made the two tokens, one at a time, and look at the
        parts that then touch: a rule for them that comes before the merges undone so far
        would have joined the tokens.
        """
        later = len(self.left)
        while True:
            if self.merged.get((before, after), later) < later:
                return False
            if before > after:
                later, part = before, self.right[before]
                if part != before:
                    before = part
                    continue
                later, part = after + 1, self.left[after]
                if part == after:
                    return True
                after = part
            else:
                later, part = after + 1, self.left[after]
                if part != after:
                    after = part
                    continue
                later, part = before, self.right[before]
                if part == before:
                    return True
                before = part

    def encode_piece(self, text: str) -> bytes:
        """Token ids of one piece that no merge crosses the edge of."""
        piece, size = text.encode().decode("latin-1"), self.size
        end = len(piece)
        longest, longest_size = [-1] * (end + 1), [0] * (end + 1)
        for last, r in self.matcher.iter(piece):
            n = size[r]
            start = last + 1 - n
            if longest_size[start] < n:
                longest[start], longest_size[start] = r, n
        if longest[0] >= 0 and self.size[longest[0]] == end and self.whole(longest[0]):
            return self.packed[longest[0]]
        open_ends, tokens, at, token = bytearray(b"\x01") * (end + 1), [], 0, longest[0]
        while at < end:
            while token >= 0:
                to = at + self.size[token]
                if open_ends[to] and (not tokens or self.fits(tokens[-1], token)):
                    break
                token = self.shorter[token]
            if token >= 0:
                tokens.append(token)
                at = to
                token = longest[at]
            else:
                open_ends[at] = 0
                token = tokens.pop()
                at -= self.size[token]
                token = self.shorter[token]
        return b"".join([self.packed[t] for t in tokens])

    def whole(self, token: int) -> bool:
        """Whether merging the token's own bytes gives the token."""
        return self.left[token] == token or self.merged.get((self.left[token], self.right[token])) == token

    def encode_chunk(self, chunk: str) -> bytes:
        return b"".join(map(self.known_pieces.__getitem__, PIECES.findall(chunk)))

    def forget(self) -> None:
        """Drop what was remembered of the texts so far; the vocabulary stays."""
        self.known.clear()
        self.known_pieces.clear()
        self.fits.cache_clear()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self._encode_plain(text)
        return b"".join(
            np.array([self.special[part]], "<u4").tobytes() if k % 2 else self._encode_plain(part)
            for k, part in enumerate(self.special_pattern.split(text)))

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, CHUNKS.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 text of ids: their spans of the token table, laid end to end."""
        tokens = np.frombuffer(ids, "<u4").astype(np.int64)
        first = self.token_ends[tokens]
        sizes = self.token_ends[tokens + 1] - first
        begins = np.cumsum(sizes) - sizes
        at = np.repeat(first - begins, sizes) + np.arange(int(sizes.sum()))
        return self.token_bytes[at].tobytes().decode("utf-8", "replace").encode()


@lru_cache(maxsize=2)
def _encoder(name: str) -> BytePairEncoder:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return BytePairEncoder(file.read())


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` (string).

    ``vocabulary`` is the path of a byte-level tokenizer file on the driver; Spark ships it to
    the executors. A null or empty text has no ids and decodes to an empty text. Strings of
    special tokens within a text become those tokens. Columns of ``docs`` named like the two
    new ones are replaced; all others, and repeated rows, pass through.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rpartition("/")[2]
    kept = docs.drop("token_ids", "decoded")
    schema = T.StructType([*kept.schema.fields, T.StructField("token_ids", T.BinaryType()),
                           T.StructField("decoded", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        try:
            for batch in batches:
                for part in row_parts(batch):
                    ids = [encoder.encode(t or "") for t in part.column(text).to_pylist()]
                    back = pa.array([encoder.decode(i) for i in ids], pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary()), back],
                                                     names=[*part.schema.names, "token_ids", "decoded"])
        finally:  # Python workers outlive their tasks and would hold it through all later ones
            encoder.forget()

    return kept.mapInArrow(encode, schema)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Per document its number of tokens and digests of its ids and its decoded text."""
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
