"""Token ids of whole texts from a public vocabulary file, computed in Arrow batches.

Encoding a long word costs far more than looking it up, and most words of a corpus repeat. Where a tokenizer drops
white space before anything else crosses it, a text's ids are those of its words in a row, so each worker keeps the
ids of the words it has met. Other tokenizers encode each text as a whole.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fareline.llm.common import chunks, documents

#: Words whose ids one worker keeps, about 150 bytes each. When they are more, it starts anew.
CACHED_WORDS = 600_000


def encode_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


#: Below this character, all Latin, text is in composed form and lower case is the same for every library.
#: (The capital I with a dot becomes an i and a combining dot, U+0307.)
_SIMPLE = "\u0250"


class _Parts(dict):
    """Ids of lower-case parts that the tokenizer's split pattern leaves whole."""

    def __init__(self, model):
        super().__init__()
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.model, self.byte_characters = model, {c: as_bytes(chr(c))[0][0] for c in (*range(128, ord(_SIMPLE)), 0x307)}

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = encode_ids([t.id for t in self.model.tokenize(part.translate(self.byte_characters))])
        return ids


class _Words(dict):
    """Ids of words, by their UTF-8 bytes."""

    def __init__(self, tokenizer: Tokenizer, pattern: str):
        super().__init__()
        self.tokenizer, self.split = tokenizer, regex.compile(pattern).findall
        self.parts = _Parts(tokenizer.model)
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if max(text) < _SIMPLE and text.isprintable() and not any(s in text for s in self.special):
            ids = b"".join(map(self.parts.__getitem__, self.split(text.lower())))
        else:
            ids = encode_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids


class Encoder:
    """Encodes UTF-8 texts with the tokenizer stored in a JSON file."""

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        pattern = _word_pattern(self.tokenizer)
        self.words = _Words(self.tokenizer, pattern) if pattern else None

    def ids(self, text: bytes) -> bytes:
        """The text's ids without special tokens, as little-endian unsigned 32-bit integers."""
        if self.words is None:
            return encode_ids(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
            self.words.parts.clear()
        return b"".join(map(self.words.__getitem__, text.split()))


def _word_pattern(tokenizer: Tokenizer) -> str | None:
    """The split pattern of a tokenizer that lower-cases, drops white space and splits the rest; else None."""
    spec = json.loads(tokenizer.to_str())
    steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
    split = ((spec["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0]
    drops = split.get("type") == "Split" and split["behavior"] == "Removed" and split["invert"] and r"[^\s" in split["pattern"]["Regex"]
    return split["pattern"]["Regex"] if steps == ["NFC", "Replace", "Lowercase"] and drops else None


@lru_cache(maxsize=2)
def encoder(file: str) -> Encoder:
    """This worker's encoder for a vocabulary file; it and its words outlast single tasks."""
    return Encoder(file)


def token_pieces(docs: DataFrame, file: str, end_id: int, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the ids of every document into pieces of ``length``: doc_id, piece, start, length, ids.

    ``end_id`` follows each document's last id, so an empty or NULL text still has one piece, of that id alone. Only
    a document's last piece may be shorter. ``ids`` holds little-endian unsigned 32-bit integers. ``file`` must be
    readable on every executor.
    """
    end, width = encode_ids([end_id]), 4 * length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(file).ids
        for batch, texts in chunks(batches):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts):
                ids = encode(text or b"") + end
                rows += [(doc_id, k, k * length, len(p) // 4, p)
                         for k, p in enumerate(ids[i:i + width] for i in range(0, len(ids), width))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "piece", "start", "length", "ids"])

    return documents(docs, id_col=id_col, text_col=text_col).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")
