"""Token ids as flat binary files.

Each partition writes three files to shared storage: the ids as unsigned integers
(``.ids``, 16 bits when the vocabulary allows, else 32, little-endian), the 64-bit offset
of each document's first id and of the end (``.offsets``), and the 64-bit document ids
(``.docs``). Documents lie in ascending order of their id over all files, so a partition's
first position is the sum of the sizes before it.
"""

from __future__ import annotations

import uuid
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.batches import map_texts, slices
from turnstile.llm.subwords import tokenizer_file

#: Stands for a null document id in the files; null ids come first.
NULL_ID = -(1 << 63)
#: Ids read from a file at a time.
READ_IDS = 1 << 20


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> list[dict]:
    """Encode every text, append ``end_id`` and write the files into ``folder``, an address
    of storage that all executors share. Returns one entry per file in order: ``path``
    (without ending), ``width`` in bytes, ``n_docs``, ``n_ids`` and ``base``, the ids in
    all files before it.

    A null text is an empty one. Repeated document ids stay separate documents, in
    order of their texts. Names are
    unique to an attempt, so a task that runs again never meets its earlier files.
    """

    def write(batches):
        encoder = tokenizer_file(tokenizer)
        width = 2 if max(encoder.vocabulary - 1, end_id) < 1 << 16 else 4
        storage, root = fs.FileSystem.from_uri(folder)
        storage.create_dir(root)
        part = TaskContext.get().partitionId()
        path = f"{root}/part-{part:06d}-{uuid.uuid4().hex[:12]}"
        doc_ids, sizes = [], []
        with storage.open_output_stream(f"{path}.ids") as out:
            for rows, texts in slices(batches, "text", 2_000_000):
                doc_ids.append(rows.column("doc_id").fill_null(NULL_ID).to_numpy(zero_copy_only=False))
                for ids in encoder.encode(texts):
                    out.write(np.append(ids, np.uint32(end_id)).astype(f"<u{width}").tobytes())
                    sizes.append(len(ids) + 1)
        offsets = np.r_[0, np.cumsum(sizes, dtype=np.int64)].astype("<i8")
        for ending, values in ((".offsets", offsets), (".docs", np.concatenate([np.zeros(0, "<i8"), *doc_ids]))):
            with storage.open_output_stream(path + ending) as out:
                out.write(values.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "path": path, "width": width, "n_docs": len(sizes), "n_ids": int(offsets[-1])}]
        )

    files = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange(F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
        .transform(map_texts, write, "part long, path string, width long, n_docs long, n_ids long")
        .collect()
    )
    files.sort(key=lambda f: f["part"])
    bases = accumulate((f["n_ids"] for f in files), initial=0)
    return [f.asDict() | {"base": base} for f, base in zip(files, bases) if f["n_docs"]]


def _open(storage: fs.FileSystem, path: str):
    """The file mapped into memory where it is local, else opened for ranged reads."""
    return pa.memory_map(path) if isinstance(storage, fs.LocalFileSystem) else storage.open_input_file(path)


def read_token_files(spark: SparkSession, folder: str, files: list[dict]) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit) of every document, read back from the files."""

    def read(batches):
        storage, _ = fs.FileSystem.from_uri(folder)
        for file in (f for batch in batches for f in batch.to_pylist()):
            with _open(storage, file["path"] + ".offsets") as source:
                offsets = np.frombuffer(source.read(), "<i8")
            with _open(storage, file["path"] + ".docs") as source:
                doc_ids = np.frombuffer(source.read(), "<i8")
            width = file["width"]
            with _open(storage, file["path"] + ".ids") as source:
                at = 0
                while at < len(doc_ids):
                    end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_IDS, side="right")) - 1)
                    source.seek(int(offsets[at]) * width)
                    raw = source.read(int(offsets[end] - offsets[at]) * width)
                    ids = np.frombuffer(raw, f"<u{width}").astype("<u4")
                    cuts = offsets[at : end + 1] - offsets[at]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids[at:end], mask=doc_ids[at:end] == NULL_ID),
                            pa.array(offsets[at:end] + file["base"]),
                            pa.array(np.diff(cuts)),
                            pa.array([ids[lo:hi].tobytes() for lo, hi in zip(cuts, cuts[1:])], pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    at = end

    table = spark.createDataFrame(
        [tuple(f[c] for c in ("path", "width", "base")) for f in files], "path string, width long, base long"
    )
    return table.repartition(max(1, len(files))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
