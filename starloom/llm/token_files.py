"""Token-id files: flat unsigned integers, and 64-bit document offsets beside them.

A data set is a folder of parts in ascending order of document ids. Each part has three flat
little-endian files: ``.ids`` (token ids, 16 bits where the vocabulary allows, else 32),
``.offsets`` (unsigned 64-bit, one more than documents: where each document starts in the part)
and ``.docs`` (64-bit document ids). The number of ids before a part comes from the prefix sums
over the parts. Readers map the files into memory where the file system is local.
"""

from __future__ import annotations

import uuid
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import map_rows, stored, table, texts
from starloom.llm.tokens import default_tokenizer, document_ids
from starloom.session import new_location


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or a URL."""
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def _mapped(files: fs.FileSystem, path: str) -> pa.Buffer:
    if isinstance(files, fs.LocalFileSystem):
        with pa.memory_map(path) as source:
            return source.read_buffer()
    with files.open_input_file(path) as source:
        return source.read_buffer()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 0, width: int = 2
) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the ids to ``folder``, which all
    executors must reach.

    Returns the index of parts: ``part`` (file name without ending), ``n_docs``, ``n_ids`` and
    ``base``, the number of ids in all parts before. ``width`` is the size of an id in bytes. A
    null text counts as empty; rows with a null id are left out. Files appear under their final
    name only when complete, and a task that runs again writes files of its own.
    """
    path = tokenizer or default_tokenizer()

    def write(batches):
        files, root = _file_system(folder)
        files.create_dir(root, recursive=True)
        number = TaskContext.get().partitionId()
        part, ends, total = f"part-{number:06d}-{uuid.uuid4().hex}", [np.zeros(1, "<u8")], 0
        with (
            files.open_output_stream(f"{root}/{part}.ids") as ids,
            files.open_output_stream(f"{root}/{part}.docs") as names,
            files.open_output_stream(f"{root}/{part}.offsets") as offsets,
        ):
            offsets.write(np.zeros(1, "<u8").tobytes())
            n_docs = 0
            for batch in batches:
                ends = []
                for text in batch.column("text").to_pylist():
                    tokens = document_ids(text, path, end_id)
                    if width < 4 and tokens.max() >> 8 * width:
                        raise ValueError(f"A token id needs more than {width} bytes")
                    ids.write(tokens.astype(f"<u{width}").tobytes())
                    total += len(tokens)
                    ends.append(total)
                offsets.write(np.array(ends, "<u8").tobytes())
                names.write(batch.column("doc_id").to_numpy().astype("<i8").tobytes())
                n_docs += len(ends)
        yield pa.RecordBatch.from_pydict({"number": [number], "part": [part], "n_docs": [n_docs], "n_ids": [total]})

    ordered = texts(docs).where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = stored(ordered.mapInArrow(write, "number long, part string, n_docs long, n_ids long"), "token_parts")
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    return parts.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).where("n_docs > 0")


def read_token_files(parts: DataFrame, folder: str, width: int = 2) -> DataFrame:
    """Read parts back: one row per document with ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32``, the checksum of its ids as 32-bit integers."""

    def read(names, bases):
        files, root = _file_system(folder)
        for part, base in zip(names, bases):
            ids = np.frombuffer(_mapped(files, f"{root}/{part}.ids"), f"<u{width}")
            offsets = np.frombuffer(_mapped(files, f"{root}/{part}.offsets"), "<u8").astype(int).tolist()
            docs = np.frombuffer(_mapped(files, f"{root}/{part}.docs"), "<i8").tolist()
            for doc, start, end in zip(docs, offsets, offsets[1:]):
                yield doc, base + start, end - start, crc32(ids[start:end].astype("<u4").tobytes())

    spread = parts.select("part", "base").repartition(max(1, parts.count()), "part")
    return map_rows(spread, "doc_id long, start long, n_tokens long, ids_crc32 long", read)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents and read them back."""
    target = new_location(spark, "llm", "token_files")
    return read_token_files(write_token_files(table(spark, folder, "documents"), target), target)
