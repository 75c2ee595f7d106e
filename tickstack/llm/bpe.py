"""Token ids of whole documents from a table of distinct words, and texts from token ids.

Documents are split into words by chunks of a few megabytes. Frequent words are looked up in
a broadcast part of the word table. The others are sent to the table once for each chunk,
packed together, each distinct one is encoded there, and their ids return to the chunk, which
puts them at their positions in the documents.
"""

from __future__ import annotations

import hashlib
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.llm.words import encode, encoded_words, frequent_words, load, split, tokenizer_file
from tickstack.sources.tables import table_path

FREQUENT_WORDS = 300_000

# Columns made of the token ids of documents.
Result = Callable[[pa.ListArray], dict[str, pa.Array]]

# A task that encodes rare words keeps about this many bytes of them at hand.
CACHE_BYTES = 16 << 20

# A chunk ends with the document that brings it to this many characters.
CHUNK_CHARS = 2 << 20


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed. Most are small, so the lowest bytes of all come first,
    then the next ones."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _chunks(docs: DataFrame, ranks: dict[str, int], parts: int) -> DataFrame:
    """Chunks of ``docs``: doc_ids; sizes (words of each document) and numbers (of its words),
    packed; rare (the distinct words that are not in ``ranks``, by part of the word table) and
    key, a digest of rare. A word's number is its rank, or its place in rare after all ranks."""

    def chunk(ids: pa.Array, texts: list[list[int]], rare: dict[str, int]) -> pa.RecordBatch:
        part = np.array([zlib.crc32(word.encode()) % parts for word in rare], np.int64)
        order = np.argsort(part, kind="stable")
        places = np.arange(len(ranks) + len(rare))
        places[len(ranks) + order] = np.arange(len(ranks), len(places))
        words = list(rare)
        sent = [{"part": int(p), "words": zlib.compress(" ".join(words[at] for at in group).encode(), 1)} for p, group in groupby(order, part.__getitem__)]
        row = {
            "key": hashlib.sha256(" ".join(words).encode()).digest()[:16],
            "sizes": _packed(np.array([len(text) for text in texts])),
            "numbers": _packed(places[np.fromiter(chain.from_iterable(texts), np.int64)]),
            "rare": sent,
        }
        columns = [pa.array([value], kind) for value, kind in zip(row.values(), (pa.binary(), pa.binary(), pa.binary(), sent_type))]
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(ids)], ids), *columns], ["doc_ids", *row])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, chars, texts, rare = 0, 0, [], {}
            for at, text in enumerate(batch.column(1), 1):
                words, chars = split(text.as_py()), chars + len(text.as_py() or "")
                texts.append([ranks[word] if word in ranks else len(ranks) + rare.setdefault(word, len(rare)) for word in words])
                if chars >= CHUNK_CHARS or at == batch.num_rows:
                    yield chunk(batch.column(0)[first:at], texts, rare)
                    first, chars, texts, rare = at, 0, [], {}

    sent_type = pa.list_(pa.struct([("part", pa.int32()), ("words", pa.binary())]))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_ids array<{kind}>, key binary, sizes binary, numbers binary, rare array<struct<part int, words binary>>")


def _encode_rare(chunks: DataFrame, definition: str) -> DataFrame:
    """key and found: for each part of the word table, the ids of the chunk's rare words.

    All rows of a word come to the same task, which encodes it once."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = batch.column("rare")
            part, words = rare.flatten().flatten()
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pc.list_parent_indices(rare)), part, words], ["key", "part", "words"])

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ids are kept as bytes, which take a fraction of the room of lists.
        tokenizer, known, size = load(definition), {}, 0
        for batch in batches:
            sizes, found = [], []
            for packed in batch.column("words").to_pylist():
                words = zlib.decompress(packed).decode().split(" ")
                if size > CACHE_BYTES:
                    known, size = {}, 0
                for word in words:
                    if word not in known:
                        known[word] = np.array(encode(tokenizer, word), "<u4").tobytes()
                        size += sys.getsizeof(word) + sys.getsizeof(known[word]) + 100
                sizes.append(_packed(np.array([len(known[word]) // 4 for word in words])))
                found.append(_packed(np.frombuffer(b"".join([known[word] for word in words]), "<u4")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes, pa.binary()), pa.array(found, pa.binary())], ["key", "part", "sizes", "ids"])

    # Taking whole chunks here lets Spark read the shuffled ones again instead of making them twice.
    sent = chunks.mapInArrow(send, "key binary, part int, words binary").repartition("part")
    encoded = sent.mapInArrow(ids, "key binary, part int, sizes binary, ids binary")
    return encoded.groupBy("key").agg(F.collect_set(F.struct("part", "sizes", "ids")).alias("found"))


def _joined(chunks: DataFrame, frequent: list[list[int]], kind: str, result: Result, fields: str) -> DataFrame:
    """doc_id and the ``result`` of the ids of each document of ``chunks``, whose rare words' ids are
    in found."""
    frequent_sizes, frequent_ids = np.array([*map(len, frequent)], np.int64), np.array([*chain.from_iterable(frequent)], np.int32)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                found = sorted(batch.column("found")[at].as_py() or [], key=lambda part: part["part"])
                sizes = np.concatenate([frequent_sizes, *(_unpacked(part["sizes"]) for part in found)]).astype(np.int64)
                table = np.concatenate([frequent_ids, *(_unpacked(part["ids"]) for part in found)]).astype(np.int32)
                numbers = _unpacked(batch.column("numbers")[at].as_py())
                lengths, starts = sizes[numbers], np.cumsum(sizes) - sizes
                ends = np.concatenate([[0], np.cumsum(lengths)])
                ids = table[np.arange(ends[-1]) + np.repeat(starts[numbers] - ends[:-1], lengths)]
                texts = np.concatenate([[0], np.cumsum(_unpacked(batch.column("sizes")[at].as_py()))]).astype(np.int64)
                results = result(pa.ListArray.from_arrays(pa.array(ends[texts], pa.int32()), pa.array(ids)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[at].values, *results.values()], ["doc_id", *results])

    return chunks.mapInArrow(join, f"doc_id {kind}, {fields}")


def encode_texts(docs: DataFrame, definition: str, result: Result = lambda ids: {"ids": ids}, fields: str = "ids array<int>") -> DataFrame:
    """doc_id and ids (token ids of the whole text, without added special tokens) of every row
    of ``docs`` (doc_id, text); no ids for a null or empty text. Repeated rows stay.

    In place of the ids, ``result`` can give other columns, named in ``fields``. It runs where a
    chunk's ids are put together, so that they need not be sent on."""
    frequent = encoded_words(frequent_words(docs, FREQUENT_WORDS), definition)
    # More parts than tasks, so that each task gets about as many.
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = _chunks(docs, {word: rank for rank, word in enumerate(frequent)}, parts).repartition("key")
    found = chunks.join(_encode_rare(chunks, definition), "key", "left")
    return _joined(found, list(frequent.values()), docs.schema["doc_id"].dataType.simpleString(), result, fields)


@lru_cache(maxsize=2)
def _pieces(definition: str) -> pa.Array:
    """The tokenizer's pieces by id; one table per process."""
    tokenizer = load(definition)
    return pa.array([tokenizer.id_to_token(number) for number in range(tokenizer.get_vocab_size())], pa.string())


def decoder(definition: str) -> Callable[[pa.ListArray], pa.Array]:
    """Turns lists of token ids into texts, special tokens included: each id is joined with its
    piece of the vocabulary. Raises ValueError for a tokenizer that does more than set blanks
    between pieces."""
    tokenizer = load(definition)
    probe = encode(tokenizer, "Decoding, unquestionably!")
    if tokenizer.decode(probe, skip_special_tokens=False) != " ".join(map(tokenizer.id_to_token, probe)):
        raise ValueError("this tokenizer does not decode piece by piece")
    return lambda lists: pc.binary_join(pa.ListArray.from_arrays(lists.offsets, _pieces(definition).take(lists.values)), " ")


def _digests(parts: Iterable[bytes]) -> pa.Array:
    return pa.array([hashlib.sha256(part).hexdigest() for part in parts], pa.string())


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 digests in lowercase hex of the ids, as little-endian unsigned
    32-bit integers, and of the text decoded from them."""
    decode = decoder(definition)

    def digests(lists: pa.ListArray) -> dict[str, pa.Array]:
        values, offsets = np.asarray(lists.values).astype("<u4"), np.asarray(lists.offsets)
        return {
            "n_tokens": pa.array(np.diff(offsets).astype(np.int64)),
            "ids_sha256": _digests(values[start:end].tobytes() for start, end in zip(offsets, offsets[1:])),
            "decoded_sha256": _digests(text.as_py() for text in decode(lists).cast(pa.binary())),
        }

    return encode_texts(docs, definition, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return round_trip(spark.read.parquet(table_path(tables_dir, "documents")), tokenizer_file())


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, n_tokens, ids and decoded text of every row of ``docs``."""
    definition = tokenizer_file()
    decode = decoder(definition)

    def results(lists: pa.ListArray) -> dict[str, pa.Array]:
        return {"n_tokens": pc.list_value_length(lists).cast(pa.int64()), "ids": lists, "decoded": decode(lists)}

    return encode_texts(docs, definition, results, "n_tokens long, ids array<int>, decoded string")
