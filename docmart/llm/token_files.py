"""Token ids of a corpus as flat binary files that training jobs map into memory.

Each part of a corpus is two files: ``ids``, the token ids of its documents one after another as
unsigned little-endian integers (two bytes each if the vocabulary allows, else four), and ``rows``, two
runs of 64-bit integers: where each document begins and the last one ends, then the documents' ids. The
table ``index`` beside them lists the parts. Its prefix sums say how many tokens and documents precede
each part, so any token of the corpus is found without reading another part.

Documents lie in ascending order of ``doc_id``, missing ids first and equal ids in the order of the
input; every row is kept. A missing or empty text has the end token alone. Other columns are ignored.
"""

from __future__ import annotations

import array
import functools
import json
import os
import re
import string
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

KNOWN_WORDS = 400_000
#: Bytes of token ids that a reading task hands on at a time.
BATCH_BYTES = 8 << 20
#: A space or line break before a character that isn't white space always begins a new piece of the text.
#: Chunks keep the line break before them, but not the space.
_CUT = re.compile(r" (?=\S)|(?=\n\S)")
_WIDE = re.compile(r"[ \n](?:\s|$)")
#: Marks that are a piece of their own after a word, however many there are; an apostrophe may not be.
_MARKS = string.punctuation.replace("'", "")
_PART = "part int, name string, width int, documents long, unnamed long, tokens long"


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class WordEncoder(dict):
    """A byte-level tokenizer that asks the library once for each word it meets.

    Such a tokenizer encodes the pieces of a text independently and begins a new piece at every space
    before a word, so the ids of a text are those of its words joined. As a dictionary it holds the packed
    ids of known words with the marks that follow them.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        steps = json.loads(tokenizer)
        if steps["normalizer"] or steps["pre_tokenizer"] != {**steps["pre_tokenizer"], "type": "ByteLevel",
                                                             "add_prefix_space": False, "use_regex": True}:
            raise ValueError("only byte-level tokenizers encode the words of a text independently")
        self.library = Tokenizer.from_str(tokenizer)
        self.library.encode_special_tokens = True
        self.merge = self.library.model.tokenize
        self.type = np.dtype("<u2" if max(self.library.get_vocab().values()) < 1 << 16 else "<u4")
        self.code = "H" if self.type.itemsize == 2 else "I"
        #: Byte-level vocabularies write bytes without a visible character as those from 256 on.
        hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
        self.visible = {b: 256 + i for i, b in enumerate(hidden)}
        self.piece = functools.lru_cache(maxsize=10_000)(self._piece)

    def _piece(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, self.type).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(_MARKS)
        if word.isalpha():
            packed = self[word] + self.piece(chunk[len(word):]) if word != chunk else self._merged("Ġ", word)
        elif chunk[0] != "\n":
            packed = self._piece(" " + chunk)
        elif word[1:].isalpha():
            packed = self.piece("\n") + self._merged("", word[1:]) + (self.piece(chunk[len(word):]) if word != chunk else b"")
        else:
            packed = self._piece(chunk)
        self[chunk] = packed
        return packed

    def _merged(self, space: str, word: str) -> bytes:
        """The ids of a word of letters, which is one piece, without looking for pieces in it."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.visible)
        return array.array(self.code, [t.id for t in self.merge(space + word)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The packed ids of a whole text; none for a missing or empty one."""
        text = text or ""
        first, *chunks = _CUT.split(text) if _WIDE.search(text) else text.replace("\n", " \n").split(" ")
        if len(self) > KNOWN_WORDS:
            self.clear()
        return (self._piece(first) if first else b"") + b"".join(map(self.__getitem__, chunks))


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the token ids of all documents, each followed by ``end_id``, to a new folder that every
    executor reaches.

    A repeated task writes files of its own, and the index names those of the task that counted, so lost
    executors leave at most some unlisted files.
    """
    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name = _encoder(tokenizer), uuid.uuid4().hex
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        end = np.array([end_id], encoder.type).tobytes()
        sizes, doc_ids, unnamed = [np.zeros(1, np.int64)], [], 0
        with store.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                packed = [encoder.encode(t.as_py()) + end for t in batch["text"]]
                out.write(b"".join(packed))
                sizes.append(np.fromiter(map(len, packed), np.int64, len(packed)))
                doc_ids.append(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
                unnamed += batch["doc_id"].null_count
        ends = np.cumsum(np.concatenate(sizes)) // encoder.type.itemsize
        with store.open_output_stream(f"{root}/{name}.rows") as out:
            out.write(np.concatenate([ends.astype("<i8"), *doc_ids]).tobytes())
        row = (TaskContext.get().partitionId(), name, encoder.type.itemsize, len(ends) - 1, unnamed, int(ends[-1]))
        names = [field.split()[0] for field in _PART.split(", ")]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True))], pa.schema(
            [pa.field(n, pa.string() if n == "name" else pa.int32() if n in ("part", "width") else pa.int64())
             for n in names]))

    # The last sort key deals documents that share one id over several parts.
    ordered = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("_row"))
    ordered = ordered.repartitionByRange(F.asc_nulls_first("doc_id"), "_row").sortWithinPartitions(
        F.asc_nulls_first("doc_id"), "_row")
    ordered.select("doc_id", "text").mapInArrow(write_part, _PART).write.parquet(f"{folder}/parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    docs.sparkSession.read.parquet(f"{folder}/parts").select(
        "*", *(F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"{n}_before") for n in ("tokens", "documents"))
    ).write.parquet(f"{folder}/index")


class TokenPart:
    """One part of a written corpus, mapped into memory where its folder is a mounted one."""

    def __init__(self, folder: str, name: str, width: int, documents: int):
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        mounted = isinstance(store, pyarrow.fs.LocalFileSystem)
        self.ids, rows = (pa.memory_map(p) if mounted else store.open_input_file(p)
                          for p in (f"{root}/{name}.ids", f"{root}/{name}.rows"))
        both = np.frombuffer(rows.read_buffer(), "<i8")
        self.ends, self.doc_ids = both[:documents + 1], both[documents + 1:]
        self.type = np.dtype(f"<u{width}")

    def tokens(self, first: int, end: int) -> np.ndarray:
        """The token ids of the documents ``first`` to ``end - 1``, counted from the part's beginning."""
        self.ids.seek(int(self.ends[first]) * self.type.itemsize)
        return np.frombuffer(self.ids.read_buffer(int(self.ends[end] - self.ends[first]) * self.type.itemsize), self.type)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a written corpus: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids``, its token ids as little-endian unsigned 32-bit integers."""

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            part, first = TokenPart(folder, row["name"], row["width"], row["documents"]), 0
            while first < row["documents"]:
                limit = part.ends[first] + BATCH_BYTES // 4
                end = max(first + 1, int(np.searchsorted(part.ends, limit, "right")) - 1)
                ids = part.tokens(first, end).astype("<u4").tobytes()
                at = part.ends[first:end + 1] - part.ends[first]
                yield pa.RecordBatch.from_arrays([
                    pa.array(part.doc_ids[first:end], mask=np.arange(first, end) < row["unnamed"]),
                    pa.array(part.ends[first:end] + row["tokens_before"]), pa.array(np.diff(at)),
                    pa.LargeBinaryArray.from_buffers(pa.large_binary(), end - first,
                                                     [None, pa.py_buffer(at * 4), pa.py_buffer(ids)]).cast(pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])
                first = end

    index = spark.read.parquet(f"{folder}/index")
    return index.repartition(max(1, index.count())).mapInArrow(
        read_parts, "doc_id long, start long, n_tokens long, ids binary")
