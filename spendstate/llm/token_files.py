"""Token-id files in Simple-8b coding.

Each document is tokenized whole, an end id is appended, and the ids are packed
into 64-bit words. The ids of a document form blocks of ``BLOCK`` ids; a block
always starts a new word, and the word at which each block starts is stored, so a
reader can decode many blocks at once or jump to any of them.

A word holds a selector in its top four bits and 60 bits of payload. Selector
``s`` packs ``COUNTS[s]`` ids of ``60 // COUNTS[s]`` bits each, first id lowest.
The last selector is the escape: one id of any width in the whole payload.

Files are Parquet, written and committed by Spark, with one row per document in
ascending id order within and across shards. ``read_documents`` decodes them.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendstate.llm.columns import prepare_text_session

BLOCK = 128
# Ids in a word by selector; the last one is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE = len(COUNTS) - 1
WIDTHS = 60 // COUNTS

# Text of one shard. A task remembers the words that it has encoded, so larger shards
# take less time for each text.
SHARD_BYTES = 48 << 20

FILE_COLUMNS = "doc_id bigint, n_tokens bigint, words binary, block_starts binary, shard int, shard_start bigint"


def encode_blocks(ids: np.ndarray, lengths: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Pack concatenated documents; returns each one's words and block starts.

    ``ids`` holds unsigned 32-bit ids, ``lengths`` the number of each document.
    """
    blocks_of = -(-lengths // BLOCK)
    n_blocks = int(blocks_of.sum())
    if not n_blocks:
        return [b""] * len(lengths), [b""] * len(lengths)
    first_block = np.cumsum(blocks_of) - blocks_of
    # Lay every document out from the start of its first block, padded with zeros.
    doc_start = np.cumsum(lengths) - lengths
    place = np.arange(len(ids)) + np.repeat(first_block * BLOCK - doc_start, lengths)
    grid = np.zeros((n_blocks + 1) * BLOCK, dtype=np.uint64)
    grid[place] = ids
    size = np.full(n_blocks, BLOCK)
    full = blocks_of > 0
    size[(first_block + blocks_of - 1)[full]] = (lengths - (blocks_of - 1) * BLOCK)[full]

    selector = _selectors(grid, n_blocks)
    # Walk all blocks side by side, one word of each per step.
    live, at, starts = np.arange(n_blocks), np.zeros(n_blocks, dtype=np.int64), []
    while len(live):
        start = live * BLOCK + at
        starts.append(start)
        at = at + COUNTS[selector[start]]
        more = at < size[live]
        live, at = live[more], at[more]
    start = np.sort(np.concatenate(starts))
    chosen = selector[start]
    packed = chosen.astype(np.uint64) << np.uint64(60)
    for s in range(len(COUNTS)):
        rows = np.flatnonzero(chosen == s)
        room = BLOCK - start[rows] % BLOCK
        for k in range(COUNTS[s] if len(rows) else 0):
            if k:
                rows, room = rows[room > k], room[room > k]
            packed[rows] |= grid[start[rows] + k] << np.uint64(k * WIDTHS[s])
    packed = packed.astype("<u8", copy=False)
    block_end = np.cumsum(np.bincount(start // BLOCK, minlength=n_blocks))
    block_start = np.append(0, block_end[:-1])
    out_words, out_starts = [], []
    for first, n in zip(first_block.tolist(), blocks_of.tolist()):
        if not n:
            out_words.append(b"")
            out_starts.append(b"")
            continue
        low = block_start[first]
        out_words.append(packed[low : block_end[first + n - 1]].tobytes())
        out_starts.append((block_start[first : first + n] - low).astype("<u4").tobytes())
    return out_words, out_starts


def _selectors(grid: np.ndarray, n_blocks: int) -> np.ndarray:
    """For each position the selector that packs the most ids from there on."""
    # An id's bit length is the exponent of the same number as a double.
    exponent = (grid.astype(np.float64).view(np.int64) >> 52) - 1022
    bits = np.maximum(exponent, 0).astype(np.uint8).reshape(-1, BLOCK)[:n_blocks]
    selector = np.full(bits.shape, ESCAPE, dtype=np.uint8)
    widest, ahead = bits, 1  # widest id among the next ``ahead`` of the same block
    for count in sorted(COUNTS.tolist())[1:]:
        later = np.zeros_like(bits)
        later[:, : ahead - count] = widest[:, count - ahead :]
        widest, ahead = np.maximum(widest, later), count
        s = int(np.flatnonzero(COUNTS == count)[0])
        selector[widest <= WIDTHS[s]] = s
    return selector.reshape(-1)


def decode_blocks(words: list[bytes], block_starts: list[bytes], lengths: np.ndarray) -> np.ndarray:
    """Ids of the given documents, concatenated; all their blocks decode at once."""
    packed = np.frombuffer(b"".join(words), dtype="<u8")
    blocks_of = -(-lengths // BLOCK)
    n_words = np.array([len(w) // 8 for w in words], dtype=np.int64)
    starts = np.frombuffer(b"".join(block_starts), dtype="<u4").astype(np.int64)
    starts += np.repeat(np.cumsum(n_words) - n_words, blocks_of)
    selector = (packed >> np.uint64(60)).astype(np.int64)
    count = COUNTS[selector]
    before = np.cumsum(count) - count
    per_block = np.diff(np.append(starts, len(packed)))
    inside = before - np.repeat(before[starts], per_block)
    place = inside + np.repeat(np.arange(len(starts)) * BLOCK, per_block)
    grid = np.zeros(len(starts) * BLOCK, dtype="<u4")
    for s in range(len(COUNTS)):
        rows = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s] if len(rows) else 0):
            if k:
                rows = rows[inside[rows] + k < BLOCK]
            grid[place[rows] + k] = (packed[rows] >> np.uint64(k * WIDTHS[s])) & mask
    first_block = np.cumsum(blocks_of) - blocks_of
    doc_start = np.cumsum(lengths) - lengths
    return grid[np.arange(lengths.sum()) + np.repeat(first_block * BLOCK - doc_start, lengths)]


# Memory of a task for the words that it has encoded; a word takes some 200 bytes and its ids.
REMEMBERED_BYTES = 170_000_000
BYTES_PER_WORD = 200
# Longer words seldom come again, so they are not remembered.
REMEMBERED_CHARS = 100
# Texts are split into words in groups of about this many bytes.
BYTES_AT_ONCE = 4_000_000


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    """For each byte whether it lies in one of the ranges, ends included."""
    found = np.zeros(256, dtype=bool)
    for first, last in ranges:
        found[first : last + 1] = True
    return found


LETTER = _bytes_in((65, 90), (97, 122))
VISIBLE = _bytes_in((33, 126))
# Bytes before which a word may end: space, line end and ASCII marks.
BORDER = _bytes_in((10, 10), (32, 47), (58, 64), (91, 96), (123, 126))
# First bytes of characters that are surely no white space.
VISIBLE_START = _bytes_in((33, 126), (0xC3, 0xE0), (0xE4, 0xF4))
# Last bytes of the white space characters that take three bytes.
WIDE_SPACE_END = _bytes_in((0x80, 0x8A), (0x9F, 0x9F), (0xA8, 0xA9), (0xAF, 0xAF))


def _word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Positions in UTF-8 ``data`` at which the texts can be cut without changing their ids.

    The splitter always ends a piece between a visible character and white space and
    between a letter and a mark, and around a line end that stands alone.
    """
    at = np.flatnonzero(BORDER[data])
    before = data[at - 1]
    letter, visible = LETTER[before], VISIBLE[before]
    # Characters of several bytes: Latin letters have two, white space two or three.
    wide = np.flatnonzero(before >= 0x80)
    last, second, third = before[wide], data[at[wide] - 2], data[at[wide] - 3]
    times_or_divided = (second == 0xC3) & ((last == 0x97) | (last == 0xB7))
    letter[wide] = (second >= 0xC3) & (second <= 0xC9) & ~times_or_divided
    space = (second == 0xC2) & ((last == 0x85) | (last == 0xA0))
    visible[wide] = ~(space | ((third >= 0xE1) & (third <= 0xE3) & WIDE_SPACE_END[last]))

    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[at[np.where(data[at] <= 32, visible, letter)]] = True
    begins[text_starts] = True
    line_end = at[data[at] == 10]
    after = line_end[begins[line_end]] + 1
    after = after[after < len(data)]
    begins[after[VISIBLE_START[data[after]]]] = True
    return np.flatnonzero(begins[:-1])


class WordwiseTokenizer:
    """Byte-level BPE over whole texts, encoding each distinct word once.

    Byte-level BPE never merges across the borders between words, white space and
    marks, so a text's ids are those of its words in order. Beyond
    ``REMEMBERED_BYTES`` it starts anew.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        # The library cuts these out before it splits a text into words.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}
        self.id_bytes = 0
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.byte_chars = dict(zip(printable, map(chr, printable)))
        self.byte_chars |= {b: chr(256 + n) for n, b in enumerate(others)}

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def _word(self, word: str) -> bytes:
        letters = word[1:] if word[:1] == " " else word
        # Latin letters are one piece that needs no splitter.
        if not letters.isalpha() or not (letters.isascii() or max(letters) <= "\u024f"):
            return self._whole(word)
        if word.isascii():
            mapped = word.replace(" ", self.byte_chars[32])
        else:
            mapped = word.encode().decode("latin-1").translate(self.byte_chars)
        ids = [token.id for token in self.model.tokenize(mapped)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of each of the distinct words."""
        if len(self.words) * BYTES_PER_WORD + self.id_bytes > REMEMBERED_BYTES:
            self.words, self.id_bytes = {}, 0
        known, out = self.words, []
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = self._word(word)
                if len(word) <= REMEMBERED_CHARS:
                    known[word] = ids
                    self.id_bytes += len(ids)
            out.append(ids)
        return out

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        column = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())
        column = column.fill_null("")
        sizes = pc.binary_length(column).to_numpy()
        group = np.cumsum(sizes) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(column)]
        out: list[bytes] = []
        for start, end in zip(cuts, cuts[1:]):
            out += self._encode_group(column[start:end], sizes[start:end])
        return out

    def _encode_group(self, texts: pa.Array, sizes: np.ndarray) -> list[bytes]:
        ends = np.cumsum(sizes)
        if not len(ends) or not ends[-1]:
            return [b""] * len(ends)
        first = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset]
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[first : first + ends[-1]]
        starts = _word_starts(data, ends - sizes)
        offsets = np.append(starts, len(data)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._words(distinct), pa.large_binary()).take(words.indices)
        id_ends = np.frombuffer(ids.buffers()[1], dtype=np.int64)
        coded = ids.buffers()[2].to_pybytes()
        bounds = id_ends[np.searchsorted(starts, np.append(0, ends))].tolist()
        out = [coded[a:b] for a, b in zip(bounds, bounds[1:])]
        for n in np.flatnonzero(self._holds_added(texts)).tolist():
            out[n] = self._whole(texts[n].as_py())
        return out

    def _holds_added(self, texts: pa.Array) -> np.ndarray:
        found = np.zeros(len(texts), dtype=bool)
        for token in self.added:
            found |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        return found


def write_token_files(
    documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0, shards: int | None = None
) -> None:
    """Tokenize every text and write the ids as Simple-8b files to ``folder``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A
    null or empty text has no ids but the end id. Rows that repeat a doc_id are
    each written. The texts are range-partitioned by doc_id, so shard ``k``
    holds smaller ids than shard ``k + 1``; by default there is one for every
    ``SHARD_BYTES`` of text. ``folder`` must not exist yet.
    """
    spark = prepare_text_session(documents.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    keys = [F.col("doc_id"), F.xxhash64("text")]
    if not shards:
        size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
        shards = size // SHARD_BYTES + 1
    ordered = rows.repartitionByRange(shards, *keys).sortWithinPartitions("doc_id", F.xxhash64("text"))

    def run(batches):
        from pyspark import TaskContext

        tokenizer = WordwiseTokenizer(definition.value)
        shard, start = TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            coded = [ids + end for ids in tokenizer.encode(batch.column(1))]
            lengths = np.array([len(c) // 4 for c in coded], dtype=np.int64)
            words, starts = encode_blocks(np.frombuffer(b"".join(coded), dtype="<u4"), lengths)
            offsets = start + np.cumsum(lengths) - lengths
            start += int(lengths.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(lengths),
                    pa.array(words, pa.binary()),
                    pa.array(starts, pa.binary()),
                    pa.array(np.full(len(lengths), shard, dtype=np.int32)),
                    pa.array(offsets),
                ],
                names=["doc_id", "n_tokens", "words", "block_starts", "shard", "shard_start"],
            )

    ordered.mapInArrow(run, FILE_COLUMNS).write.parquet(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the token files: doc_id, start, n_tokens, words, block_starts.

    ``start`` counts the ids of all documents before it over all shards.
    """
    files = spark.read.parquet(folder)
    # One row per shard, so a single ordered pass over them is small.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = files.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    before = before.select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return files.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "words", "block_starts"
    )


def token_checksums(stored: DataFrame) -> DataFrame:
    """Decode the ids of ``read_documents`` and return their CRC-32 per document.

    Columns: doc_id, start, n_tokens and ids_crc32, the unsigned
    checksum of the ids as little-endian unsigned 32-bit integers.
    """
    prepare_text_session(stored.sparkSession)
    fed = stored.select("doc_id", "start", "n_tokens", "words", "block_starts")

    def run(batches):
        for batch in batches:
            lengths = batch.column(2).to_numpy()
            ids = decode_blocks(batch.column(3).to_pylist(), batch.column(4).to_pylist(), lengths)
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[a:b].data) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
            columns = [batch.column(0), batch.column(1), batch.column(2), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return fed.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
