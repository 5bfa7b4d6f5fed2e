"""Token ids of a corpus as flat binary files with document offsets.

Each file holds the ids of consecutive documents as unsigned little-endian integers, of 16
bits where the vocabulary allows it, else 32. Beside it lie the offset of every document (and
the end) and the document ids, both as 64-bit integers. ``index`` (Parquet) has one row a
file with the number of ids in all files before it, so the place of any document in the whole
corpus is that base plus its offset. Readers map the files into memory.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, filterfalse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playvalue.llm.text import row_parts

#: Pieces remembered by a task, and the longest that is.
CACHE_PIECES, CACHE_CHARS = 800_000, 64
LETTERS, DIGITS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"
#: The split pattern of such tokenizers, for the characters that usual texts have. The commonest pieces come first.
PIECES = re.compile(rf"[{LETTERS}]+|'(?:[stmd]|re|ve|ll)|[{DIGITS}]|[^\t-\r \xa0{LETTERS}{DIGITS}]+")
#: What takes a text out of the short way: characters beyond Latin letters and punctuation, which
#: may combine or change with their neighbours, and the start of a special token.
UNUSUAL, SPECIAL = re.compile("[^\t-\r -~\xa0-\u012f\u0131-\u024f\u2010-\u2027\u2030-\u205e]"), "<|"
NO_ID = np.iinfo(np.int64).min


class WordEncoder:
    """Encodes with a tokenizer that lower-cases text and drops white space.

    Such a tokenizer gives a text the ids of its pieces, one after the other, so each piece is
    encoded only once. Texts with unusual characters are encoded whole.
    """

    def __init__(self, path: str, dtype: str):
        self.tokenizer, self.dtype = Tokenizer.from_file(path), dtype
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def learn_pieces(self, pieces: list[str]) -> None:
        """Encode many pieces in one go, as words of one text."""
        for at in range(0, len(pieces), 1000):
            part = pieces[at:at + 1000]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ends = np.searchsorted(found.word_ids, np.arange(len(part) + 1))
            if found.word_ids and found.word_ids[-1] == len(part) - 1:
                ids, size = np.array(found.ids, self.dtype).tobytes(), np.dtype(self.dtype).itemsize
                self.pieces.update((p, ids[size * a:size * b]) for p, a, b in zip(part, ends[:-1].tolist(), ends[1:].tolist(), strict=True))
            else:
                self.pieces.update((p, self.whole(p)) for p in part)

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.pieces) > CACHE_PIECES:
            self.pieces = {}
        split = [None if SPECIAL in t or UNUSUAL.search(t) else PIECES.findall(t.lower()) for t in texts]
        new = set(filterfalse(self.pieces.__contains__, chain.from_iterable(filter(None, split))))
        self.learn_pieces(sorted(new))
        look_up = self.pieces.__getitem__
        ids = [self.whole(t) if pieces is None else b"".join(map(look_up, pieces)) for t, pieces in zip(texts, split, strict=True)]
        for piece in filter(lambda p: len(p) > CACHE_CHARS, new):
            del self.pieces[piece]
        return ids


@lru_cache(maxsize=2)
def _encoder(name: str, dtype: str) -> WordEncoder:
    return WordEncoder(SparkFiles.get(name), dtype)


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI, and the path on it."""
    scheme, colon, path = uri.partition(":")
    if not colon or scheme == "file":
        path = path if colon else uri
        return fs.LocalFileSystem(), "/" + path.lstrip("/") if path.startswith("/") else path
    return fs.FileSystem.from_uri(uri)


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int) -> DataFrame:
    """Write the ids of every text, each followed by ``end_id``, in ascending ``doc_id`` order.

    ``vocabulary`` is a tokenizer file on the driver whose splitting drops white space;
    ``folder`` is a new folder on storage that all executors share. Returns the index: ``part``,
    ``file``, ``bits``, ``documents``, ``tokens`` and ``base``. Null and empty texts have the end
    id only. Rows that share an id follow one another; a null id comes first. A task that is
    run again writes files of its own, and only those of the finished run are in the index.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rpartition("/")[2]
    highest = max(Tokenizer.from_file(vocabulary).get_vocab(with_added_tokens=True).values())
    dtype = "<u2" if max(highest, end_id) < 1 << 16 else "<u4"
    end = np.array([end_id], dtype).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        encoder, (store, root) = _encoder(name, dtype), _storage(folder)
        file, sizes, keys = f"{root}/part-{task.partitionId():06d}-{task.taskAttemptId()}", [0], []
        out = None
        for batch in batches:
            if batch.num_rows and out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{file}.ids")
            for part in row_parts(batch, 200):
                for ids in encoder.encode([t or "" for t in part.column(1).to_pylist()]):
                    out.write(ids + end)
                    sizes.append(len(ids + end) // np.dtype(dtype).itemsize)
            keys.append(batch.column(0).fill_null(NO_ID).to_numpy())
        if out is not None:
            out.close()
            for kind, values in (("offsets", np.cumsum(sizes, dtype="<i8")), ("docs", np.concatenate(keys))):
                with store.open_output_stream(f"{file}.{kind}") as side:
                    side.write(values.astype("<i8").tobytes())
            yield pa.RecordBatch.from_pydict({
                "part": [task.partitionId()], "file": [file.rpartition("/")[2]], "bits": [8 * np.dtype(dtype).itemsize],
                "documents": [len(sizes) - 1], "tokens": [int(sum(sizes))]})

    # Texts are shuffled, not ids: finding the ranges reads its input once more.
    files = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        write, "part long, file string, bits long, documents long, tokens long")
    rows = sorted(files.collect())  # one row a file
    bases = accumulate([r.tokens for r in rows], initial=0)
    index = spark.createDataFrame([(*r, base) for r, base in zip(rows, bases, strict=False)],
                                  "part long, file string, bits long, documents long, tokens long, base long")
    index.coalesce(1).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, schema: str,
                     visit: Callable[[np.ndarray, np.ndarray, np.ndarray, int], Iterator[dict]]) -> DataFrame:
    """Map every file into memory and return what ``visit`` makes of it.

    ``visit`` gets the document ids, their offsets, the ids of all documents and the base of
    the file, and gives column dictionaries that fit ``schema``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _storage(folder)

        def load(path: str, dtype: str) -> np.ndarray:
            if isinstance(store, fs.LocalFileSystem):
                return np.memmap(path, dtype, "r")
            with store.open_input_file(path) as file:
                return np.frombuffer(file.read_buffer(), dtype)

        for batch in batches:
            for row in batch.to_pylist():
                file = f"{root}/{row['file']}"
                for columns in visit(load(f"{file}.docs", "<i8"), load(f"{file}.offsets", "<i8"),
                                     load(f"{file}.ids", f"<u{row['bits'] // 8}"), row["base"]):
                    yield pa.RecordBatch.from_pydict(columns)

    index = spark.read.parquet(f"{folder}/index")
    files = max(1, index.count())
    return index.repartition(min(files, 4096), "part").mapInArrow(read, schema)


def document_spans(docs: np.ndarray, offsets: np.ndarray, ids: np.ndarray, base: int) -> Iterator[dict]:
    """Start, length and checksum of each document, from one file."""
    for at in range(0, len(docs), 10_000):
        part = range(at, min(at + 10_000, len(docs)))
        yield {"doc_id": pa.array([None if docs[i] == NO_ID else int(docs[i]) for i in part], pa.int64()),
               "start": pa.array([base + int(offsets[i]) for i in part], pa.int64()),
               "n_tokens": pa.array([int(offsets[i + 1] - offsets[i]) for i in part], pa.int64()),
               "ids_crc32": pa.array([zlib.crc32(ids[offsets[i]:offsets[i + 1]].astype("<u4")) for i in part], pa.int64())}


SPANS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
