"""Token-id files with keyed access: raw ids, indexed by a minimal perfect hash of the document keys.

A folder holds shards in ascending key order.  Each shard is two files:

* ``*.ids``: the ids of its documents one after the other, little-endian, 16 bits
  each where the vocabulary allows it and 32 bits otherwise;
* ``*.idx``: offsets of the documents, and a minimal perfect hash that maps each
  key to its slot with a stored fingerprint, so a lookup reads a constant number
  of values and an absent key is noticed.

The table ``manifest`` names the shards of the tasks that succeeded; files that a
failed or repeated attempt left behind are not in it.
"""

from __future__ import annotations

import io
import json
import os
import uuid
import zlib
from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.shingles import mix, text_slices
from tidemark.session import run_dir

END_ID = 1
SHARD_IDS = 1 << 25
#: Words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1 << 19
#: Bytes of text whose words are looked up together.
ENCODED_BYTES = 1 << 21
WORDS_AT_ONCE = 1000
#: A word that texts hardly hold.
MARK = "\x01"
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LETTER = np.isin(np.arange(256), [ord(c) for c in ascii_letters])
MANIFEST = "part int, shard int, path string, first_key long, last_key long, n_docs long, n_ids long"


class WordEncoder:
    """Encodes texts word by word, asking the tokenizer once per distinct word.

    The tokenizer must never join signs across ASCII white space, which holds for
    vocabularies whose pre-tokenizer drops it.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.width = "<u2" if len(vocabulary) <= 1 << 16 else "<u4"
        self.mark = self._encoded([MARK])[0]
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        #: For each id, whether it ends a run of signs that the pre-tokenizer keeps together.
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for sign, i in vocabulary.items() if suffix and sign.endswith(suffix)]] = True
        split = self.tokenizer.pre_tokenizer
        apart = split is not None and all(len(split.pre_tokenize_str(c + sign)) == 2 for c in ascii_lowercase for sign in ",.")
        #: Signs that never share an id with a letter before them.
        self.apart = np.isin(np.arange(256), [ord(sign) for sign in ",."] if apart else [])
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.starts, self.sizes = np.zeros(0, self.width), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.width) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _of_words(self, words: list[str], letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words`` one after the other, and how many each has.

        Words are encoded as one text, as a call for each costs more than its encoding.
        Those of ``letters`` alone have a run each if as many runs are closed as there are
        words.  Others are told apart by a mark, unless one of them holds it.
        """
        if letters:
            ids = self._encoded([" ".join(words)])[0]
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(words) and ends[-1] == len(ids):
                return ids, np.diff(ends, prepend=0)
        if len(self.mark) == 1:
            ids = self._encoded([f" {MARK} ".join([*words, ""])])[0]
            marks = ids == self.mark[0]
            ends = np.flatnonzero(marks)
            if len(ends) == len(words):
                return ids[~marks], np.diff(ends, prepend=-1) - 1
        found = self._encoded(words)
        return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where distinct ``words`` stand among the known ones; learns those that are new."""
        at = pc.index_in(words, value_set=self.words)
        fresh = at.is_null().to_numpy(zero_copy_only=False)
        at = at.fill_null(0).to_numpy().astype(np.int64)
        new = words.filter(pa.array(fresh))
        at[fresh] = len(self.words) + np.arange(len(new))
        letters = pc.utf8_is_alpha(new).to_numpy(zero_copy_only=False)
        starts, sizes, parts, length = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64), [self.ids], len(self.ids)
        for kind in (True, False):
            rows = np.flatnonzero(letters == kind)
            for own in (rows[k:k + WORDS_AT_ONCE] for k in range(0, len(rows), WORDS_AT_ONCE)):
                ids, counts = self._of_words(new.take(pa.array(own)).to_pylist(), kind)
                starts[own], sizes[own] = length + np.cumsum(counts) - counts, counts
                parts.append(ids)
                length += len(ids)
        self.words, self.ids = pa.concat_arrays([self.words, new]), np.concatenate(parts)
        self.starts, self.sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes])
        return at

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(ids, ids per text)`` for runs of texts, each text closed by the end id."""
        for _, data, offsets in text_slices(texts, ENCODED_BYTES):
            if len(self.words) > REMEMBERED_WORDS:
                self._forget()
            # A word with a comma or full stop behind it is the same word.
            signs = np.flatnonzero(self.apart[data[1:-1]] & _LETTER[data[:-2]] & _SPACE[data[2:]]) + 1
            data, offsets = np.insert(data, signs, 0x20), offsets + np.searchsorted(signs, offsets)
            own = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
            # The vocabulary folds case, but special tokens are spelled exactly.
            own = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(own, "<|"), own, pc.ascii_lower(own)))
            words = own.flatten().dictionary_encode()
            at = self._places(words.dictionary)[words.indices.to_numpy()]
            sizes = self.sizes[at]
            ends = np.cumsum(sizes)
            flat = self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
            upto = np.concatenate([[0], ends])[np.cumsum(own.value_lengths().to_numpy())]
            yield np.insert(flat, upto, END_ID), np.diff(upto, prepend=0) + 1


def _level(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(keys + salt) % np.uint64(size)).astype(np.int64)


def build_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sizes of the levels and their bits, for distinct 64-bit ``keys``.

    A key owns the bit it hashes to on the first level where no other remaining
    key does; its slot is the number of set bits before that one.
    """
    sizes, bits, left = [], [], keys
    while len(left):
        size = 2 * len(left) + 1
        at = _level(left, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        left = left[~alone[at]]
    return sizes, np.concatenate(bits or [np.zeros(0, bool)])


def hash_slots(keys: np.ndarray, sizes: list[int], bits: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The slot of each key, -1 for keys that are surely absent."""
    slots, base = np.full(len(keys), -1), 0
    for level, size in enumerate(sizes):
        at = base + _level(keys, level, size)
        slots = np.where((slots < 0) & bits[at], ranks[at], slots)
        base += size
    return slots


class Shard:
    """Reads one shard; ``path`` is without the ending."""

    def __init__(self, path: str):
        self.files, self.path = fs.FileSystem.from_uri(path)
        with self.files.open_input_file(self.path + ".idx") as f:
            head, *arrays = _unpack(f.read())
        self.width, self.levels = head["width"], head["levels"]
        self.offsets, self.keys, self.known, bits, self.prints, self.records = arrays
        self.bits = np.unpackbits(bits, count=sum(self.levels)).astype(bool)
        self.ranks = np.cumsum(self.bits) - self.bits

    def payload(self) -> np.ndarray:
        with self.files.open_input_file(self.path + ".ids") as f:
            return np.frombuffer(f.read(), self.width)

    def get(self, key: int) -> np.ndarray | None:
        """The ids of the first document with ``key``, None if there is none."""
        keys = np.array([key], np.int64).view(np.uint64)
        slot = int(hash_slots(keys, self.levels, self.bits, self.ranks)[0])
        if slot < 0 or self.prints[slot] != _print(keys)[0]:
            return None
        start, end = self.offsets[self.records[slot]:self.records[slot] + 2] * np.dtype(self.width).itemsize
        with self.files.open_input_file(self.path + ".ids") as f:
            return np.frombuffer(f.read_at(int(end - start), int(start)), self.width)


def _print(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys) >> np.uint64(32)).astype("<u4")


def _pack(head: dict, *arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    text = json.dumps(head).encode()
    out.write(len(text).to_bytes(8, "little") + text)
    for a in arrays:
        np.save(out, a, allow_pickle=False)
    return out.getvalue()


def _unpack(raw: bytes) -> list:
    file = io.BytesIO(raw)
    out = [json.loads(file.read(int.from_bytes(file.read(8), "little")))]
    while file.tell() < len(raw):
        out.append(np.load(file, allow_pickle=False))
    return out


def _write_shard(path: str, keys: np.ndarray, known: np.ndarray, sizes: np.ndarray, parts: list[np.ndarray], width: str) -> None:
    """``known`` is False for documents without a key; they can be read in order, not looked up."""
    files, name = fs.FileSystem.from_uri(path)
    with files.open_output_stream(name + ".ids") as f:
        for part in parts:
            f.write(part.astype(width).tobytes())
    records = np.flatnonzero(known)
    distinct, first = np.unique(keys[records].view(np.uint64), return_index=True)
    levels, bits = build_hash(distinct)
    slots = hash_slots(distinct, levels, bits, np.cumsum(bits) - bits)
    prints, at = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<i8")
    prints[slots], at[slots] = _print(distinct), records[first]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype("<i8")
    with files.open_output_stream(name + ".idx") as f:
        f.write(_pack({"width": width, "levels": levels}, offsets, keys.astype("<i8"), known, np.packbits(bits), prints, at))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into ``folder``; returns its manifest.

    Documents are written in ascending ``doc_id`` order, those without one first.
    A null text is empty and holds the end id alone.  Documents that share a
    ``doc_id`` are all written; a lookup finds the first.  ``tokenizer`` is the
    path of a ``tokenizers`` JSON file that every worker can read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, shard = WordEncoder(tokenizer), TaskContext.get(), 0
        name = f"{folder}/{task.partitionId():06d}-{uuid.uuid4().hex}"
        keys, sizes, parts = [], [], []

        def close() -> pa.RecordBatch:
            own, own_sizes = pa.concat_arrays(keys), np.concatenate(sizes)
            known = own.is_valid().to_numpy(zero_copy_only=False)
            values = own.fill_null(0).to_numpy()
            _write_shard(f"{name}-{shard:04d}", values, known, own_sizes, parts, encoder.width)
            ends = values[known][[0, -1]].tolist() if known.any() else [None, None]
            row = [task.partitionId(), shard, f"{name}-{shard:04d}", *ends, len(values), int(own_sizes.sum())]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema)

        for batch in batches:
            ids, at = batch.column("doc_id").cast(pa.int64()), 0
            for flat, lengths in encoder.encode(batch.column("text")):
                keys.append(ids.slice(at, len(lengths)))
                sizes.append(lengths)
                parts.append(flat)
                at += len(lengths)
                if sum(map(len, parts)) >= SHARD_IDS:
                    yield close()
                    keys, sizes, parts, shard = [], [], [], shard + 1
        if keys:
            yield close()

    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("path", pa.string()), ("first_key", pa.int64()),
                        ("last_key", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])
    files, name = fs.FileSystem.from_uri(folder)
    files.create_dir(name, recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, read back from the files.

    ``start`` counts the ids of all documents before it; the checksum is that of
    the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["path"])
                ids, offsets = shard.payload(), shard.offsets
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.record_batch({
                    "doc_id": pa.array(shard.keys, pa.int64(), mask=~shard.known), "start": row["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets), "ids_crc32": pa.array(sums, pa.int64())})

    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("path", "part", "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    spread = placed.select("path", "start").repartition(F.col("path"))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_id_files(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token-id files and list them as read back.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_token_files(write_token_files(docs, run_dir(spark, "token_ids"), path))
