"""Store token ids in files of byte planes, and read them back.

The ids of a file are cut into blocks of fixed size.  A block is transposed:
first the lowest byte of every id, then the next byte, and so on; each plane is
a zstandard frame of its own, so the almost constant high bytes shrink to
nearly nothing.  A file ends with its index: where each block's planes lie, and
the documents with their numbers of ids.  Files hold documents in ascending
``doc_id`` order, and so do the files among themselves.

    8 bytes   "IDPLANES"
    frames    planes of block 0, planes of block 1, ...
    frame     index (Arrow stream of documents; block and plane sizes in its metadata)
    8 bytes   size of the index frame, little-endian

Defined results: null and empty texts hold only the end id; an empty table
gives no files.
"""

from __future__ import annotations

import json
import os
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.batches import slices
from wattline.llm.pair_merging import byte_alphabet
from wattline.sources.tables import new_workspace, read_table

MAGIC = b"IDPLANES"
BLOCK_IDS = 1 << 16
WIDTH = 4  # bytes of an id

#: Ids in one file; a task with more writes several files.
FILE_IDS = 1 << 26

#: Bytes of text encoded at once: the more, the fewer words are looked up twice.
ENCODED_BYTES = 8 << 20

#: Distinct words remembered by a Python worker before it starts anew.
REMEMBERED = 1_000_000

VOCABULARY = "byte_bpe_50k.json"

#: Marks that start a piece of their own after a letter, and do not occur in special strings.
MARKS = ".,;:!?#$&%*()+=/"
CLOSED = rf"\pL[{MARKS}]+$"

#: How the vocabulary file writes a blank at the start of a token.
BLANK = "\u0120"


# ------------------------------------------------------------------ file format


class PlaneWriter:
    """Writes one file of ids."""

    def __init__(self, folder: str):
        self.name = f"ids-{uuid.uuid4().hex}.planes"
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        self.out = system.open_output_stream(f"{path}/{self.name}")
        self.out.write(MAGIC)
        self.pack = zstandard.ZstdCompressor(level=1).compress
        self.waiting: list[np.ndarray] = []
        self.held = self.total = 0
        self.blocks: list[list[int]] = []
        self.documents: list[int] = []
        self.sizes: list[int] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.documents.append(doc_id)
        self.sizes.append(len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= BLOCK_IDS:
            ready = np.concatenate(self.waiting)
            whole = len(ready) - len(ready) % BLOCK_IDS
            for k in range(0, whole, BLOCK_IDS):
                self.write_block(ready[k : k + BLOCK_IDS])
            self.waiting, self.held = [ready[whole:]], len(ready) - whole

    def write_block(self, ids: np.ndarray) -> None:
        planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, WIDTH).T)
        frames = [self.pack(p.tobytes()) for p in planes]
        self.blocks.append([len(f) for f in frames])
        self.out.write(b"".join(frames))

    def close(self) -> None:
        if self.held:
            self.write_block(np.concatenate(self.waiting))
        index = pa.table({"doc_id": pa.array(self.documents, pa.int64()), "n_tokens": pa.array(self.sizes, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema.with_metadata({"planes": json.dumps(self.blocks)})) as stream:
            stream.write_table(index)
        frame = self.pack(sink.getvalue().to_pybytes())
        self.out.write(frame + len(frame).to_bytes(8, "little"))
        self.out.close()


def read_documents(folder: str, name: str) -> Iterator[tuple[int, int, np.ndarray]]:
    """(doc_id, ids before it in the file, ids) of every document of a file, in order."""
    system, path = fs.FileSystem.from_uri(folder)
    unpack = zstandard.ZstdDecompressor().decompress
    with system.open_input_file(f"{path}/{name}") as file:
        end = file.size() - 8
        size = int.from_bytes(file.read_at(8, end), "little")
        index = pa.ipc.open_stream(unpack(file.read_at(size, end - size))).read_all()
        blocks = iter(json.loads(index.schema.metadata[b"planes"]))
        file.seek(len(MAGIC))
        ready = np.empty(0, "<u4")
        start = 0
        for doc_id, count in zip(index["doc_id"].to_pylist(), index["n_tokens"].to_pylist()):
            parts, have = [ready], len(ready)
            while have < count:
                planes = [np.frombuffer(unpack(file.read(n)), np.uint8) for n in next(blocks)]
                parts.append(np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").ravel())
                have += len(parts[-1])
            ready = np.concatenate(parts) if len(parts) > 1 else ready
            yield doc_id, start, ready[:count]
            ready = ready[count:]
            start += count


# --------------------------------------------------------------------- encoding


def as_strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


class WordIds(dict):
    """Ids of a word with the blank before it, from the tokenizers library.

    No piece of a byte-level vocabulary reaches across the left side of a single
    blank between visible characters, so a text's ids are those of its words one
    after another, and each distinct word is encoded once.  Marks after a word's
    last letter are pieces of their own, so words that differ in them share the rest.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.marks: dict[str, bytes] = {}
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        if self.tokenizer.normalizer is not None:
            raise ValueError("vocabularies that change texts before splitting them are not supported")
        self.alphabet = dict(enumerate(byte_alphabet()))
        size = self.tokenizer.get_vocab_size()
        self.after_blank = np.array([(self.tokenizer.id_to_token(i) or "").startswith(BLANK) for i in range(size)])

    def library(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, "<u4").tobytes() for f in found]

    def learn(self, words: list[str]) -> None:
        """Encode new words.

        One of letters only is a single piece, which the library's model takes as
        it is.  The others are encoded in one text, whose ids are cut where a
        word's blank begins.
        """
        merged = self.tokenizer.model.tokenize
        for word in words:
            if word.isalpha():
                piece = word.encode().decode("latin-1").translate(self.alphabet)
                self[word] = array("I", [t.id for t in merged(BLANK + piece)]).tobytes()
        words = [w for w in words if w not in self]
        if not words:
            return
        ids = np.frombuffer(self.library([" " + " ".join(words)])[0], "<u4")
        starts = np.flatnonzero(self.after_blank[ids])
        if len(starts) == len(words):
            cuts = [*(4 * starts).tolist(), 4 * len(ids)]
            packed = ids.tobytes()
            self.update(zip(words, [packed[a:b] for a, b in zip(cuts, cuts[1:])]))
        else:
            self.update(zip(words, self.library([" " + w for w in words])))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text.

        Words are counted off in Arrow, so that each distinct one of a batch is
        looked up once; the ids of the texts are then gathered in one step.
        """
        if len(self) > REMEMBERED:
            self.clear()
            self.marks.clear()
        lists = pc.split_pattern(pc.fill_null(texts, ""), " ")
        begins = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        coded = lists.flatten().dictionary_encode()
        place = coded.indices.to_numpy().astype(np.int64)
        closed = pc.match_substring_regex(coded.dictionary, CLOSED)
        words = as_strings(coded.dictionary)
        stems = as_strings(pc.if_else(closed, pc.utf8_rtrim(coded.dictionary, MARKS), coded.dictionary))
        packed = list(map(self.get, stems))
        new = [i for i, ids in enumerate(packed) if ids is None]
        self.learn([w for w in {stems[i] for i in new} if w and not w[0].isspace() and not w[-1].isspace()])
        for i in new:
            packed[i] = self.get(stems[i])
        unknown = np.array([ids is None for ids in packed], bool)  # white space beside a blank
        for i in np.flatnonzero(closed.to_numpy(zero_copy_only=False) & ~unknown).tolist():
            marks = words[i][len(stems[i]) :]
            packed[i] += self.marks.get(marks) or self.marks.setdefault(marks, self.library([marks])[0])

        firsts = [words[i] for i in place[begins].tolist()]  # no blank before them
        place[begins] = len(words) + np.arange(len(begins))
        alone = np.array([not w or w[-1].isspace() for w in firsts], bool)
        odd = np.logical_or.reduceat(np.concatenate([unknown, alone])[place], begins) if len(begins) else alone
        packed = [ids or b"" for ids in packed] + self.library(firsts)

        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // WIDTH
        ids, before = np.frombuffer(b"".join(packed), "<u4"), np.cumsum(sizes) - sizes
        own = sizes[place]
        ends = np.cumsum(own)
        gathered = ids[np.repeat(before[place] - ends + own, own) + np.arange(own.sum())]
        results = np.split(gathered, ends[begins[1:] - 1])
        whole = np.flatnonzero(odd).tolist()
        for i, found in zip(whole, self.library([texts[i].as_py() or "" for i in whole])):
            results[i] = np.frombuffer(found, "<u4")
        return results


_workers: dict[int, WordIds] = {}


def write_token_files(
    docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = 0, text: str = "text"
) -> DataFrame:
    """Encode whole texts, append ``end_id`` to each and write them to ``folder``.

    Returns the list of files: file, first_doc, n_tokens, and ``start``, the ids
    in all files before it.  Only files on that list belong to the data; others
    in the folder are left from tasks that did not finish.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)  # one vocabulary file
    ids_folder = f"{folder}/ids"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        words = _workers.get(key) or _workers.setdefault(key, WordIds(shared.value))
        end = np.array([end_id], "<u4")
        files: list[PlaneWriter] = []
        for batch in batches:
            for part in slices(batch, "text", ENCODED_BYTES):
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), words.encode(part.column("text"))):
                    if not files or files[-1].total >= FILE_IDS:
                        if files:
                            files[-1].close()
                        files.append(PlaneWriter(ids_folder))
                    files[-1].add(doc_id, np.concatenate([ids, end]))
        if files:
            files[-1].close()
            yield pa.RecordBatch.from_pydict(
                {
                    "file": [f.name for f in files],
                    "first_doc": [f.documents[0] for f in files],
                    "n_tokens": [f.total for f in files],
                }
            )

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", F.col(text).alias("text")).repartitionByRange(parts, "doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(write, "file string, first_doc long, n_tokens long").write.parquet(
        f"{folder}/files"
    )
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return spark.read.parquet(f"{folder}/files").withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).cast("long")
    )


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens and token_ids (little-endian unsigned 32-bit)."""
    ids_folder = f"{folder}/ids"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, base in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                rows: list[tuple] = []
                held = 0
                for doc_id, start, ids in read_documents(ids_folder, name):
                    rows.append((doc_id, base + start, len(ids), ids.tobytes()))
                    held += len(ids)
                    if held >= 1 << 20:
                        yield to_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        names = ("doc_id", "start", "n_tokens", "token_ids")
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # without a number, few tasks would get all files
    return files.select("file", "start").repartition(tasks).mapInArrow(
        read, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def document_token_files(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents to files, read them back and return where each document lies."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        tokenizer_json = f.read()
    folder = new_workspace(spark, "token-files")
    files = write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_json, folder)
    return read_token_files(files, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
