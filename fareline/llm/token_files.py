"""A tokenised corpus as flat binary files, read back through memory maps.

Format: a folder with, for every range of document ids, three flat files of little-endian integers:

* ``<name>.ids``: the token ids of all its documents in a row, unsigned, 16 bits wide where the vocabulary fits, else 32;
* ``<name>.offsets``: unsigned 64-bit, the first id of each document within the file, then the number of ids;
* ``<name>.docs``: signed 64-bit document ids; a missing id is the smallest value.

``manifest`` is a Parquet table that names the files in order. A task writes under a name of its own and reports it only
when the files are complete, so files of failed or repeated attempts are never listed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.common import CHUNK_BYTES, chunks, documents
from fareline.llm.tokens import encode_ids, encoder

MANIFEST = "part int, name string, width int, n_docs long, n_tokens long"
NO_ID = -(1 << 63)


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and the path on it; Hadoop writes local URIs with a single slash."""
    return pafs.FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write them to ``folder`` in ascending id order, ``end_id`` after each document.

    ``folder`` is a new path or URI that all executors reach. Documents without an id come first and repeated ids in no
    fixed order; a NULL text is empty and has only its end id. An empty table gives an empty manifest.
    """
    fs, path = filesystem(folder)
    fs.create_dir(path, recursive=True)
    end = encode_ids([end_id])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = filesystem(folder)
        tokens = encoder(tokenizer)
        width = 2 if tokenizer_size(tokens) <= 1 << 16 and end_id < 1 << 16 else 4
        part = TaskContext.get().partitionId()
        name, n_docs, n_tokens = f"{part:06d}-{uuid.uuid4().hex}", 0, 0
        out = None
        for batch, texts in chunks(batches):
            if out is None:
                out = [fs.open_output_stream(f"{path}/{name}.{kind}") for kind in ("ids", "offsets", "docs")]
            ids = [tokens.ids(t or b"") + end for t in texts]
            ends = n_tokens + np.cumsum([len(i) // 4 for i in ids])
            out[0].write(np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes())
            out[1].write(np.concatenate(([n_tokens], ends[:-1])).astype("<u8").tobytes())
            out[2].write(np.array([NO_ID if d is None else d for d in batch.column(0).to_pylist()], "<i8").tobytes())
            n_docs, n_tokens = n_docs + len(ids), int(ends[-1])
        if out is not None:
            out[1].write(np.array([n_tokens], "<u8").tobytes())
            for stream in out:
                stream.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "name": [name], "width": pa.array([width], pa.int32()),
                "n_docs": pa.array([n_docs], pa.int64()), "n_tokens": pa.array([n_tokens], pa.int64())})

    (documents(docs, id_col=id_col, text_col=text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest"))


def tokenizer_size(tokens) -> int:
    """Number of ids of an encoder's vocabulary, added tokens included."""
    return tokens.tokenizer.get_vocab_size(with_added_tokens=True)


def flat_file(fs: pafs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A flat file as an array: memory-mapped where it is local, else read."""
    if fs.get_file_info(path).size == 0:
        return np.empty(0, dtype)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with fs.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a tokenised corpus: doc_id, start, n_tokens, ids (little-endian unsigned 32-bit integers).

    ``start`` counts the ids of all documents before this one. Each file learns how many ids precede it from a prefix sum
    over the manifest, so files are read independently.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = filesystem(folder)
        for file in (row for batch in batches for row in batch.to_pylist()):
            ids, offsets, docs = (flat_file(fs, f"{path}/{file['name']}.{kind}", dtype) for kind, dtype in (
                ("ids", f"<u{file['width']}"), ("offsets", "<u8"), ("docs", "<i8")))
            first = 0
            while first < len(docs):
                # As many documents as fill one output batch, one at least.
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
                cuts = offsets[first:last + 1].astype("int64")
                data = np.asarray(ids[cuts[0]:cuts[-1]]).astype("<u4")
                rows = [data[a:b].tobytes() for a, b in zip(cuts[:-1] - cuts[0], cuts[1:] - cuts[0])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.asarray(docs[first:last]), pa.int64(), mask=docs[first:last] == NO_ID),
                    pa.array(cuts[:-1] + file["base"], pa.int64()), pa.array(np.diff(cuts), pa.int64()),
                    pa.array(rows, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                first = last

    return files.repartitionByRange(max(1, manifest.count()), "part").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")
