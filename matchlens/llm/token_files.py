"""Token ids of a corpus in binary files, and their way back.

Ids are written as ranks of frequency over the whole corpus: the 256 most frequent tokens
take one byte. A file is a run of blocks. Each block starts with a header of four
unsigned 32-bit little-endian integers: number of documents, of values, of control bytes
and of data bytes. Then follow the doc_ids (signed 64-bit), the documents' token counts
(unsigned 32-bit), the control bytes and the data bytes of ``varints``. Documents ascend
by doc_id within a file and from file to file. ``files`` lists the files in that order, with
the number of tokens before each; ``vocabulary`` maps ranks to ids.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.llm import varints
from matchlens.llm.staging import shuffle_partitions, staged
from matchlens.llm.tokenizing import shared_encoder
from matchlens.llm.words import text_slices
from matchlens.session import run_dir

BLOCK_TOKENS = 1 << 20

Batches = Iterator[pa.RecordBatch]


class TokenFiles(NamedTuple):
    files: DataFrame
    vocabulary: np.ndarray


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 2, folder: str | None = None) -> TokenFiles:
    """Encodes every whole text, appends ``end_id`` and writes all ids in ascending doc_id order.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. A NULL or
    empty text has only its end id. A NULL doc_id is written as the smallest 64-bit integer,
    so it comes first. Documents that share a doc_id follow one another. An empty table
    gives no files. ``tokenizer`` is a file that every executor can read; ``folder``, by default a
    new one in the shared folder, must be reachable from every executor too.

    A task that runs again writes a new file under another name. Only files listed in
    ``files`` belong to the result.
    """
    spark = docs.sparkSession
    folder = folder or run_dir(spark, "token-files")
    encoded = staged(spark, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                     .mapInArrow(_encode_texts(tokenizer, end_id), "doc_id long, ids binary"), "token-ids")
    # At most one row for each entry of the tokenizer's vocabulary.
    counts = (encoded.select("ids").mapInArrow(_count_ids, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
              .toPandas().sort_values(["n", "id"], ascending=[False, True]))
    vocabulary = counts["id"].to_numpy(np.uint32)
    ordered = (encoded.withColumn("doc_id", F.coalesce("doc_id", F.lit(int(np.iinfo(np.int64).min))))
               .repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id"))
    written = staged(spark, ordered.mapInArrow(_write_blocks(folder, vocabulary),
                                               "path string, first_doc long, n_docs long, n_tokens long"), "token-file-list")
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return TokenFiles(written.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))), vocabulary)


def read_token_files(stored: TokenFiles, summary: Callable[[np.ndarray], int] | None = None) -> DataFrame:
    """Reads the files back: ``doc_id``, ``start`` (tokens of all documents before), ``n_tokens``, and ``ids``.

    With ``summary``, a function of a document's ids (end id included) to an integer, the
    last column is ``summary`` instead, and the ids stay in the tasks.
    """
    vocabulary, smallest = stored.vocabulary, int(np.iinfo(np.int64).min)
    name, kind, arrow_type = ("summary", "long", pa.int64()) if summary else ("ids", "array<long>", pa.list_(pa.int64()))

    def rows(batches: Batches) -> Batches:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                for ids, counts, ranks in _blocks(path):
                    values = vocabulary[ranks]
                    ends = np.cumsum(counts, dtype=np.int64)
                    begins = ends - counts
                    found = [summary(values[a:b]) if summary else values[a:b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, mask=ids == smallest), pa.array(start + begins), pa.array(counts.astype(np.int64)),
                         pa.array(found, arrow_type)], ["doc_id", "start", "n_tokens", name])
                    start += int(counts.sum())

    files = stored.files.select("path", "start")
    return (files.repartition(shuffle_partitions(files.sparkSession))
            .mapInArrow(rows, f"doc_id long, start long, n_tokens long, {name} {kind}"))


def _encode_texts(tokenizer: str, end_id: int) -> Callable[[Batches], Batches]:
    def rows(batches: Batches) -> Batches:
        import zstandard

        encoder, packer = shared_encoder(tokenizer, spans=False), zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for part in text_slices(batch):
                tokens = encoder.encode(part.column("text"))
                wide = encoder.tokenizer.get_vocab_size() > 1 << 16 or end_id >= 1 << 16
                ids = tokens.ids.astype("<u4" if wide else "<u2")
                end = ids.dtype.type(end_id).tobytes()
                packed = [bytes([ids.itemsize]) + packer.compress(ids[a:b].tobytes() + end)
                          for a, b in zip(tokens.first[:-1].tolist(), tokens.first[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "ids"])

    return rows


def _unpack(packed: list[bytes]) -> list[np.ndarray]:
    import zstandard

    unpacker = zstandard.ZstdDecompressor()
    return [np.frombuffer(unpacker.decompress(p[1:]), f"<u{p[0]}") for p in packed]


def _count_ids(batches: Batches) -> Batches:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, len(batch), 1000):
            ids = np.concatenate(_unpack(batch.column("ids").slice(at, 1000).to_pylist()))
            more = np.bincount(ids, minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], ["id", "n"])


def _write_blocks(folder: str, vocabulary: np.ndarray) -> Callable[[Batches], Batches]:
    def rows(batches: Batches) -> Batches:
        ranks = np.zeros(int(vocabulary.max(initial=0)) + 1, np.uint32)
        ranks[vocabulary] = np.arange(len(vocabulary), dtype=np.uint32)
        store, place = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        name = f"tokens-{uuid.uuid4().hex}.bin"
        out, first, n_docs, n_tokens = None, 0, 0, 0
        for ids, texts in _document_runs(batches):
            if out is None:
                store.create_dir(place, recursive=True)
                out, first = store.open_output_stream(f"{place}/{name}"), int(ids[0])
            counts = np.array([len(t) for t in texts], "<u4")
            control, data = varints.encode(ranks[np.concatenate(texts)])
            out.write(np.array([len(ids), counts.sum(), len(control), len(data)], "<u4").tobytes())
            out.write(np.array(ids, "<i8").tobytes() + counts.tobytes() + control + data)
            n_docs, n_tokens = n_docs + len(ids), n_tokens + int(counts.sum())
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "first_doc": first, "n_docs": n_docs, "n_tokens": n_tokens}])

    return rows


def _document_runs(batches: Batches) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Documents in runs of about ``BLOCK_TOKENS`` tokens."""
    ids: list[int] = []
    texts: list[np.ndarray] = []
    total = 0
    for batch in batches:
        for at in range(0, len(batch), 100):
            part = batch.slice(at, 100)
            ids += part.column("doc_id").to_pylist()
            texts += (new := _unpack(part.column("ids").to_pylist()))
            total += sum(map(len, new))
            if total >= BLOCK_TOKENS:
                yield ids, texts
                ids, texts, total = [], [], 0
    if ids:
        yield ids, texts


def _blocks(path: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The doc_ids, token counts and ranks of each block of a file."""
    store, place = fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
    with store.open_input_stream(place) as data:
        while header := data.read(16):
            n_docs, n_values, n_control, n_data = np.frombuffer(header, "<u4").tolist()
            ids = np.frombuffer(data.read(8 * n_docs), "<i8")
            counts = np.frombuffer(data.read(4 * n_docs), "<u4")
            yield ids, counts, varints.decode(data.read(n_control), data.read(n_data), n_values)
