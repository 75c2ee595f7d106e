"""Words of texts and their tokens, for tokenizers that drop white space.

Such a tokenizer encodes a text as the row of its white-space-separated words, each by
itself. So a word that occurs a million times needs encoding once.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Python's str.split also splits at these four; tokenizers treat them as ordinary text.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WHITE_SPACE = re.compile(r"[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

# A task keeps at most this many words while it counts, and passes on a fifth of them.
COUNTED_WORDS = 500_000


def tokenizer_file(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file, by default ``name`` in the folder TOKENIZER_DIR names.

    The content, not the path, goes to the executors, which may not see the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def load(definition: str) -> Tokenizer:
    """The tokenizer, without truncation and padding; one per process.

    Raises ValueError if it does not encode each word of a text by itself."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = "One  two,\nthree four! "
    if encode(tokenizer, probe) != [token for word in probe.split() for token in encode(tokenizer, word)]:
        raise ValueError("this tokenizer does not encode words one by one")
    return tokenizer


def encode(tokenizer: Tokenizer, text: str) -> list[int]:
    """Token ids of a text, without added special tokens."""
    return tokenizer.encode(text, add_special_tokens=False).ids


def split(text: str | None) -> list[str]:
    """Words of a text between Unicode white space; none for null."""
    if not text:
        return []
    if any(separator in text for separator in SEPARATORS):
        return [word for word in WHITE_SPACE.split(text) if word]
    return text.split()


def frequent_words(texts: DataFrame, size: int) -> DataFrame:
    """Columns ``word`` and ``n`` (occurrences): about the ``size`` most frequent words of all
    texts in ``text``.

    Each task sums up its whole input and passes on only its most frequent words, so the
    words themselves are never shuffled. Rare words may be missed; callers need another
    way for words outside the table anyway."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(split(text.as_py()))
                if len(counts) > COUNTED_WORDS:
                    counts = Counter(dict(counts.most_common(COUNTED_WORDS // 2)))
        best = counts.most_common(COUNTED_WORDS // 5)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in best], pa.string()), pa.array([n for _, n in best], pa.int64())], ["word", "n"])

    totals = texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return totals.orderBy(F.desc("n"), "word").limit(size)


def encoded_words(words: DataFrame, definition: str) -> dict[str, list[int]]:
    """Token ids of each ``word``, those of largest ``n`` first; for a table of bounded size."""

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(definition)
        for batch in batches:
            found = [encode(tokenizer, word.as_py()) for word in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], ["word", "n", "ids"])

    table = words.select("word", "n").repartition("word").mapInArrow(ids, "word string, n long, ids array<int>").toArrow()
    table = table.sort_by([("n", "descending"), ("word", "ascending")])
    return dict(zip(table["word"].to_pylist(), table["ids"].to_pylist()))
