"""Scoring texts with an n-gram language model counted over the whole corpus.

Every word and n-gram counts, however rare, and no worker holds more than a shard of them. Texts are
taken a few megabytes at a time. Each such chunk sends its distinct n-grams, with their counts, to
their shards once. A shard adds up what all chunks sent, builds a trie of it (``ngram_trie``) and
answers every chunk with the counts of its n-grams in the whole corpus. So one exchange both fits the
model and asks it.

An n-gram's shard depends on all its words, so the many successors of a common word are spread
evenly. Probabilities are smoothed towards those of the shorter context (a Dirichlet prior): that takes the counts
of an n-gram and of its context, and a text that has the one has the other.

A word goes by a 64-bit hash, so word counts are exact. A longer n-gram goes by 48 bits: 16 of its context
and 32 of the whole. Among four billion n-grams, about one in 65,000 shares its number with another.
What is sent is sorted, kept as differences and compressed, since the n-grams of a corpus outweigh its texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.llm.ngram_trie import Trie
from docmart.session import short_lived_shuffles

#: The end of a text as a token; no word is empty.
END = b""
ORDER = 3
SMOOTHING = 0.1
#: Uses of a context that its shorter context's opinion is worth.
PRIOR = 30.0
SHARD_TOKENS = 1_000_000
#: Bytes of text that a token takes, at the least, on average.
TOKEN_BYTES = 5
#: The larger a chunk, the fewer n-grams are sent twice, and the more memory a worker takes.
CHUNK_BYTES = 8_000_000
_HELD = 400_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_UNMIX = np.uint64(pow(int(_MIX), -1, 1 << 64))
_HALF = np.uint64(32)
_LOW = np.uint64(16)
_CONTEXT = np.uint64(0xFFFF000000000000)
_WHOLE = np.uint64(0x0000FFFFFFFF0000)


def tokens(text: str | None) -> list[bytes]:
    """Words (runs of anything but ASCII white space, A-Z in lower case), then the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, count) over all tokens of ``docs``. Tasks hand on partial counts whenever their table
    is large, so a task's memory doesn't depend on its input."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.record_batch({"word": pa.array(seen.keys(), pa.binary()),
                                   "count": pa.array(seen.values(), pa.int64())})
            seen.clear()
            return out

        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens(text.as_py()))
                if len(seen) > _HELD:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(partial, "word binary, count long").groupBy("word").agg(
        F.sum("count").alias("count"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end with the text that brings them to CHUNK_BYTES."""
    held, size = [], 0
    for batch in batches:
        begin = 0
        for end, length in enumerate(pc.binary_length(batch["text"]).to_pylist(), 1):
            size += length or 0
            if size >= CHUNK_BYTES:
                yield pa.concat_batches([*held, batch.slice(begin, end - begin)])
                held, size, begin = [], 0, end
        if begin < len(batch):
            held.append(batch.slice(begin))
    if held:
        yield pa.concat_batches(held)


def _split(texts: pa.Array) -> pa.ListArray:
    """The ``tokens`` of many texts. A space after the last word leaves an empty word there, the end."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    return pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " ")))


def _numbered(words: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """The distinct words, and the place of each word among them. Common ones come first, so most places are small
    numbers; rare ones follow by letters. Both compress well."""
    coded = words.dictionary_encode()
    at, distinct = coded.indices.to_numpy(), coded.dictionary
    uses = np.bincount(at, minlength=len(distinct))
    by = pc.sort_indices(pa.table({"uses": np.where(uses < 4, 0, uses), "word": distinct}),
                         [("uses", "descending"), ("word", "ascending")])
    place = np.empty(len(by), np.uint32)
    place[by.to_numpy()] = np.arange(len(by))
    return distinct.take(by).cast(pa.binary()).to_pylist(), place[at]


def _ngrams(hashes: np.ndarray, word: np.ndarray, sizes: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of some texts, whose tokens are given by their places in ``hashes``, as sorted numbers;
    then for each length (rows) and token (columns) which of them ends there. One past the last stands for those that
    a text is too short for."""
    place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    words, context = hashes[word], np.zeros(len(word), np.uint64)
    whole, keys = [place >= n for n in range(1, order)], [hashes]
    for fits in whole:
        context = np.roll(context * _MIX + words, 1)
        keys.append(((context & _CONTEXT) | (((context * _MIX + words) >> _LOW) & _WHOLE))[fits])
    # Multiplied by an odd number, keys of one context lie far apart, and yet can be told from each other.
    ngrams, at = np.unique(np.concatenate(keys) * _MIX, return_inverse=True)
    places = np.full((order, len(word)), len(ngrams), np.int64)
    places[0] = at[word]
    longer = np.split(at, np.cumsum([len(k) for k in keys])[:-1])[1:]
    for row, fits, found in zip(places[1:], whole, longer, strict=True):
        row[fits] = found
    return ngrams, places


def _dealt(ngrams: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """Each shard that has some of the sorted n-grams, and where these lie."""
    shard = ((ngrams >> _HALF) * np.uint64(shards)) >> _HALF
    cuts = np.flatnonzero(np.diff(shard)) + 1
    for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(shard)], strict=True):
        if end > begin:
            yield int(shard[begin]), slice(begin, end)


def _squeezed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _restored(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _packed(values: np.ndarray) -> bytes:
    """First all lowest bytes, then all second ones, and so on, which compresses well for small numbers."""
    return _squeezed(values.view(np.uint8).reshape(len(values), -1).T.tobytes())


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(_restored(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _packed_ngrams(ngrams: np.ndarray) -> bytes:
    """Sorted n-grams as differences. The lowest bits, which only single words have, stay as they are."""
    high = ngrams >> _LOW
    return _packed((np.diff(high, prepend=np.uint64(0)) << _LOW) | (ngrams & np.uint64(0xFFFF)))


def _unpacked_ngrams(data: bytes) -> np.ndarray:
    values = _unpacked(data, np.uint64)
    return (np.cumsum(values >> _LOW) << _LOW) | (values & np.uint64(0xFFFF))


def _summed(ngrams: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams, sorted, with the sums of their counts."""
    distinct, at = np.unique(ngrams, return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, at, count)
    return distinct, total


def score(docs: DataFrame, training: Column, order: int = ORDER, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text, ...) by a model of the rows for which ``training`` is true:
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (by word counts alone) and score
    (by the model), both in log10.

    A missing text is an empty one, which is an end alone. Without training rows all words are equally
    likely.
    """
    learned = F.coalesce(training, F.lit(False))
    with short_lived_shuffles(docs.sparkSession):
        total, distinct = count_words(docs.where(learned)).agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    norm = total + SMOOTHING * (distinct + 1)
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = 1 + size // (TOKEN_BYTES * shard_tokens)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each chunk one row with its tokens, and one for each shard with the n-grams sent there."""
        for chunk in _chunks(batches):
            split = _split(chunk["text"])
            sizes = np.diff(split.offsets.to_numpy()).astype(np.int64)
            words, word = _numbered(split.flatten())
            ngrams, places = _ngrams(_hashes(words), word, sizes, order)
            learn = np.repeat(chunk["training"].to_numpy(zero_copy_only=False), sizes)
            count = np.bincount(places[:, learn].ravel(), minlength=len(ngrams) + 1)[:-1].astype(np.uint32)
            name = chunk["row"][0].as_py()
            sent = [(shard, _packed_ngrams(ngrams[at]), _packed(count[at]))
                    for shard, at in _dealt(ngrams, shards)]
            yield pa.record_batch({
                "chunk": pa.array([name] * (len(sent) + 1), pa.int64()),
                "shard": pa.array([name % shards, *(s[0] for s in sent)], pa.int32()),
                "ids": pa.array([chunk["doc_id"].to_pylist()] + [None] * len(sent), pa.list_(pa.int64())),
                "sizes": pa.array([_packed(sizes)] + [None] * len(sent), pa.binary()),
                "first": pa.array([_squeezed(b" ".join(words)), *(s[1] for s in sent)], pa.binary()),
                "second": pa.array([_packed(word), *(s[2] for s in sent)], pa.binary())})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Puts counts in the whole corpus in place of a chunk's own; rows with tokens pass unchanged."""
        pieces, ngrams, count = [], np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            yield batch.filter(pc.is_valid(batch["ids"]))
            new = batch.filter(pc.is_null(batch["ids"]))
            if len(new):
                pieces.append(new)
                ngrams, count = _summed(
                    np.concatenate([ngrams, *(_unpacked_ngrams(x.as_py()) for x in new["first"])]),
                    np.concatenate([count, *(_unpacked(x.as_py(), np.uint32) for x in new["second"])]))
        keys = ngrams[count > 0] * _UNMIX
        by = np.argsort(keys)
        trie = Trie(*_parts(keys[by]), count[count > 0][by])
        for piece in pieces:
            asked = [_unpacked_ngrams(x.as_py()) for x in piece["first"]]
            keys, counts = np.concatenate(asked) * _UNMIX, np.empty(sum(map(len, asked)), np.int64)
            by = np.argsort(keys)  # Asked in order, a trie is searched faster.
            counts[by] = trie.counts(*_parts(keys[by]))
            answers = [_packed(x) for x in np.split(counts, np.cumsum([len(x) for x in asked])[:-1])]
            empty = pa.array([b""] * len(piece), pa.binary())
            yield pa.record_batch([piece["chunk"], piece["shard"], piece["ids"], piece["sizes"], empty,
                                   pa.array(answers, pa.binary())], names=piece.schema.names)

    def put_together(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("shard").to_pylist()
        texts = next(r for r in rows if r["ids"] is not None)
        counts = np.concatenate([_unpacked(r["second"], np.int64) for r in rows if r["ids"] is None] + [np.zeros(1, np.int64)])
        sizes = _unpacked(texts["sizes"], np.int64)
        hashes = _hashes(_restored(texts["first"]).split(b" "))
        _, places = _ngrams(hashes, _unpacked(texts["second"], np.uint32), sizes, order)
        seen = counts[places]
        p = (seen[0] + SMOOTHING) / norm
        base = np.log10(p)
        for n in range(1, order):
            context = np.where(places[n] < len(counts) - 1, np.roll(seen[n - 1], 1), 0)
            p = (seen[n] + PRIOR * p) / (context + PRIOR)
        sums = lambda x: np.add.reduceat(x, np.cumsum(sizes) - sizes)
        return pa.table({"doc_id": pa.array(texts["ids"], pa.int64()), "n_tokens": sizes,
                         "n_known": sums((seen[0] > 0).astype(np.int64)), "base_score": sums(base),
                         "score": sums(np.log10(p))})

    numbered = docs.select(F.col("doc_id").cast("long"), "text", learned.alias("training"),
                           F.monotonically_increasing_id().alias("row"))
    flow = "chunk long, shard int, ids array<long>, sizes binary, first binary, second binary"
    answers = numbered.mapInArrow(ask, flow).groupBy("shard").applyInArrow(answer, flow)
    scored = answers.groupBy("chunk").applyInArrow(
        put_together, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words))


def _parts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What n-grams hold of their context, and the rest, which tells apart those of one context."""
    return (keys >> np.uint64(48)).astype(np.uint16), keys & np.uint64(0x0000FFFFFFFFFFFF)
