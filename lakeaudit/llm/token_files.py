"""Write a corpus as token ids, and read it back.

Ids are ranked by how often the corpus uses them, so that the commonest 256 take one byte. A rank
takes one to four bytes; the lengths lie apart, as four two-bit codes in each control byte. Reading
looks the lengths up in a table of 256 control bytes.

A folder of token files holds two Parquet tables. Each row of ``blocks`` is a block of consecutive
documents with the columns ``part, block, doc_ids, counts, control, data``; documents are in ascending
order of ``doc_id`` over ``part`` and ``block``. ``vocabulary`` tells which ``id`` each ``rank`` stands for, so
any later session can read the folder.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeaudit.llm.common import read_table, slices, stored
from lakeaudit.session import new_work_dir

#: Id that ends each document.
END = 0
#: Documents in a block of the files.
BLOCK = 256
#: Bytes of text that are encoded together, roughly.
TEXT_BYTES = 8 * 1024 * 1024

#: Columns of the two tables.
BLOCKS = "part int, block int, doc_ids array<long>, counts array<long>, control binary, data binary"
VOCABULARY = "rank long, id long"

#: Data bytes of the four ids that each control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1

#: Letters at the start of a piece, as a rule; ``isalpha`` decides.
LETTERS = re.compile(r" ?[^\W\d_]+")


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of ``ranks``."""
    ranks = ranks.astype("<u4")
    codes = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    quads = np.zeros((len(ranks) + 3) // 4 * 4, np.uint8)
    quads[: len(ranks)] = codes
    control = (quads.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= codes[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks that :func:`pack` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


class TextEncoder(dict):
    """Ids of whole texts by a byte-level BPE file of the ``tokenizers`` library, as bytes.

    A token never reaches over a blank that follows another character, so texts are cut there and
    the ids of each distinct piece are worked out once. The encoder maps pieces to their ids, without
    the blank before them; a text's first piece, which has none, is marked by a leading blank. A piece
    that is empty or ends in white space has None, as a token may reach over the blank after it.

    Many texts are encoded together, so that a piece is looked up once for all of them.
    """

    #: Most pieces that are kept.
    LIMIT = 2_000_000

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.kind = _id_type(self.tokenizer.get_vocab_size())
        # Byte-level files write each byte as a character: printable ones as they are, the rest from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        rest = iter(range(256, 512))
        self.spelling = {b: b if b in printable else next(rest) for b in range(256)}
        self.blank = chr(self.spelling[32])
        self.line_end = self._encode("\n")

    def bytes_of(self, ids: list[int]) -> bytes:
        return array("H" if self.kind.itemsize == 2 else "I", ids).tobytes()

    def _encode(self, text: str) -> bytes:
        return self.bytes_of(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_word(self, letters: str, before: str) -> bytes:
        """Ids of letters and the blank before them, if any: one word to the pre-tokenizer."""
        word = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.spelling)
        return self.bytes_of([t.id for t in self.model.tokenize(before + word)])

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of a piece, cut where the pre-tokenizer cuts it: at a line end, and after its first letters."""
        if piece.isalpha():
            return self._encode_word(piece, self.blank)
        if piece[0] == " " and piece[1:].isalpha():
            return self._encode_word(piece[1:], "")
        if piece.count("\n") == 1:
            before, after = piece.split("\n")
            if before and after and not before[-1].isspace() and not after[0].isspace():
                return self[before] + self.line_end + self[f" {after}"]
        letters = LETTERS.match(piece)
        if letters and letters[0].removeprefix(" ").isalpha():
            return self[letters[0]] + self[f" {piece[letters.end():]}"]
        return self._encode(piece[1:] if piece[0] == " " else f" {piece}")

    def __missing__(self, piece: str) -> bytes | None:
        ids = None if not piece or piece[-1].isspace() else self._encode_piece(piece)
        if len(piece) < 100:
            if len(self) >= self.LIMIT:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        cut = pc.split_pattern(texts, " ")
        places = cut.offsets.to_numpy()
        pieces = cut.flatten().dictionary_encode()
        firsts = pc.list_element(cut, 0).to_pylist()
        ids = [self[p] for p in chain(pieces.dictionary.to_pylist(), (f" {p}" for p in firsts))]
        which = pieces.indices.to_numpy().copy()
        which[places[:-1]] = np.arange(len(pieces.dictionary), len(ids))
        found = pa.array(ids, pa.binary()).take(pa.array(which))
        _, ends, data = found.buffers()
        ends = np.frombuffer(ends, np.int32)[places]
        whole = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), data])
        if found.null_count:
            at = np.flatnonzero(found.is_null().to_numpy(zero_copy_only=False))
            mask = np.zeros(len(texts), bool)
            mask[np.searchsorted(places, at, "right") - 1] = True
            again = [self._encode(t) for t in texts.filter(pa.array(mask)).to_pylist()]
            whole = pc.replace_with_mask(whole, pa.array(mask), pa.array(again, pa.binary()))
        return whole

    def __call__(self, text: str) -> bytes:
        return self.encode(pa.array([text], pa.string()))[0].as_py()


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for all tasks of a worker process."""
    return TextEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, ids``: the ids of each text and the end id, little-endian, two bytes
    each where the vocabulary allows, else four."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = encoder.bytes_of([END])
        for batch in batches:
            rows = max(1, batch.num_rows * TEXT_BYTES // max(1, batch.nbytes))
            for part in slices([batch], rows):
                ids = pc.binary_join_element_wise(encoder.encode(part.column("text")), end, b"")
                counts = pc.divide(pc.binary_length(ids), len(end)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), counts, ids], ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary"
    )


def _id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def id_ranks(encoded: DataFrame, vocabulary: int) -> np.ndarray:
    """Rank of each id by its count over all documents, ties by id. The driver gets one count for
    each id of the vocabulary at most."""
    kind = _id_type(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in slices(batches):
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind)
            total += np.bincount(ids, minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(vocabulary, np.int64)
    for row in rows:
        counts[row["id"]] = row["n"]
    ranks = np.empty(vocabulary, np.uint32)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(vocabulary, dtype=np.uint32)
    return ranks


def write_token_files(encoded: DataFrame, ranks: np.ndarray, folder: str) -> None:
    """Write ``encoded`` in the file format to ``folder``, which must be new."""
    kind = _id_type(len(ranks))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for block, batch in enumerate(slices(batches, BLOCK)):
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind)
            control, data = pack(ranks[ids])
            lists = [pa.array([batch.column(c).to_pylist()], pa.list_(pa.int64())) for c in ("doc_id", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), *lists, pa.array([control]), pa.array([data])],
                ["part", "block", "doc_ids", "counts", "control", "data"],
            )

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, BLOCKS).write.option("compression", "zstd").parquet(f"{folder}/blocks")
    by_rank = pa.table({"rank": np.arange(len(ranks)), "id": np.argsort(ranks)})
    encoded.sparkSession.createDataFrame(by_rank).coalesce(1).write.parquet(f"{folder}/vocabulary")


def _read(spark: SparkSession, folder: str, name: str, kind: str, values: Callable[[np.ndarray, np.ndarray], pa.Array]) -> DataFrame:
    """``doc_id, start, n_tokens`` of each document in token files, and what ``values`` makes of the ids of a
    block and of the places where its documents end."""
    known = spark.read.schema(VOCABULARY).parquet(f"{folder}/vocabulary").toArrow()  # one row for each id of the vocabulary
    ids_of = np.zeros(len(known), "<u4")
    ids_of[known["rank"].to_numpy()] = known["id"].to_numpy()
    files = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            counts = np.array(row["counts"], np.int64)
            ids = ids_of[unpack(row["control"], row["data"], int(counts.sum()))]
            ends = np.cumsum(counts)
            starts = pa.array(row["start"] + ends - counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), starts, pa.array(counts), values(ids, ends)],
                ["doc_id", "start", "n_tokens", name],
            )

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    in_part = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    blocks = files.select("part", "block", size.alias("size"))
    parts = blocks.groupBy("part").agg(F.sum("size").alias("size"))  # one row for each file
    starts = (
        blocks.withColumn("inside", F.coalesce(F.sum("size").over(in_part), F.lit(0)))
        .join(parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("ahead")), "part")
        .select("part", "block", (F.col("ahead") + F.col("inside")).alias("start"))
    )
    return files.join(starts, ["part", "block"]).mapInArrow(read, f"doc_id long, start long, n_tokens long, {name} {kind}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each document in the token files of ``folder``; ``start`` counts the ids
    of all documents before it."""

    def lists(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int32)))

    return _read(spark, folder, "ids", "array<int>", lists)


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`read_token_files`, with ``ids_crc32`` in place of the ids: the checksum of them as four
    little-endian bytes each."""

    def sums(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(np.append(0, ends), ends)], pa.int64())

    return _read(spark, folder, "ids_crc32", "long", sums)


def write_documents(docs: DataFrame, tokenizer: str, folder: str) -> None:
    """Encode ``docs`` and write their token files to ``folder``, which must be new.

    A NULL or empty text gives the end id alone. Rows with a NULL ``doc_id`` come first, repeated
    rows each have a place of their own, an empty table gives no rows; other columns are ignored.
    """
    encoded = stored(encode_documents(docs, tokenizer), "token-ids")
    ranks = id_ranks(encoded, Tokenizer.from_file(tokenizer).get_vocab_size())
    write_token_files(encoded, ranks, folder)


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids of the byte-level vocabulary in ``TOKENIZER_DIR``; what the files hold."""
    files = new_work_dir(spark, "token-files")
    write_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), files)
    return token_checksums(spark, files)
