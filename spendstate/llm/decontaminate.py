"""Finds benchmark passages in documents with Wu-Manber multi-pattern search.

Texts are sequences of words. Patterns are windows of consecutive words of the
benchmark items. For the last two words of a position the shift table says how
far the search may jump without missing a pattern; where it may not jump, the
patterns that end in these two words are compared word by word.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstate.llm.columns import add_columns, prepare_text_session, shared, utf8

WINDOW = 13
# A document is contaminated from one hit word in this many on.
CONTAMINATED_SHARE = 20
# Characters of benchmark text that are searched for in one pass.
PASS_CHARS = 1_000_000

# Letters, digits and all non-ASCII bytes make words; A-Z are lower-cased.
WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isalnum() and not chr(b).isupper() else ord(chr(b).lower()) if chr(b).isupper() else 32
    for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


class WindowSearch:
    """Searches word sequences for windows of one length."""

    def __init__(self, length: int, windows: dict[tuple, set[str]]):
        self.length = length
        self.block = min(2, length)
        self.farthest = length - self.block + 1
        self.shift: dict = {}
        self.ending: dict = {}
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.farthest), length - end)
            self.ending.setdefault(window[-self.block :], []).append((window, items))

    def search(self, words: list[bytes]):
        """Yield the start and the items of every window that occurs."""
        at, length, block, farthest = self.length, self.length, self.block, self.farthest
        shift, ending = self.shift, self.ending
        while at <= len(words):
            tail = tuple(words[at - block : at])
            jump = shift.get(tail, farthest)
            if jump:
                at += jump
                continue
            here = tuple(words[at - length : at])
            for window, items in ending[tail]:
                if window == here:
                    yield at - length, items
            at += 1


def window_searches(items: list[tuple[str | None, str | None]], length: int = WINDOW) -> list[WindowSearch]:
    """One search per window length; an item shorter than ``length`` is one window."""
    by_length: dict[int, dict[tuple, set]] = {}
    for item_id, text in items:
        words = words_of(text.encode() if text else None)
        size = min(length, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            by_length.setdefault(size, {}).setdefault(tuple(words[at : at + size]), set()).add(item_id)
    return [WindowSearch(size, windows) for size, windows in sorted(by_length.items())]


def _scan(documents: DataFrame, items: list, length: int, text: str) -> DataFrame:
    """``documents`` with n_words, the hit word ranges and the items found."""
    searches = shared(documents.sparkSession, window_searches(items, length))

    def compute():
        found_in = searches()

        def columns(values):
            n_words, ranges, found = [], [], []
            for value in utf8(values):
                words = words_of(value)
                starts, names = [], set()
                for search in found_in:
                    for start, item_ids in search.search(words):
                        starts.append((start, start + search.length))
                        names |= item_ids
                n_words.append(len(words))
                ranges.append([edge for pair in _merged(starts) for edge in pair])
                found.append(sorted(str(name) for name in names if name is not None))
            return n_words, ranges, found

        return columns

    return add_columns(documents, text, "n_words bigint, hit_ranges array<bigint>, item_ids array<string>", compute)


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [tuple(pair) for pair in merged]


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, length: int = WINDOW, pass_chars: int = PASS_CHARS
) -> DataFrame:
    """``documents`` (doc_id, text) with the benchmark passages found in each text.

    ``benchmark`` has ``item_id`` and ``text``. Returns doc_id, n_words, n_hit
    (words inside any occurrence), item_ids (items that occur, sorted as strings)
    and contaminated: n_hit is at least a twentieth of n_words, and not 0. Null
    and wordless texts have no words; wordless items occur nowhere; items
    without an id mark words but are not listed. The benchmark's size is checked
    first: up to ``pass_chars`` characters go to the executors at once, a larger
    one is searched for in several passes whose findings are merged.
    """
    prepare_text_session(documents.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text") + 100)).first()[0] or 0
    passes = 1 + total // pass_chars
    rows = documents.select("doc_id", "text")
    if passes == 1:
        found = _scan(rows, [tuple(r) for r in items.collect()], length, "text")
    else:
        # Passes are merged by id and text. Repeated rows have the same findings:
        # these are gathered once, and returned as often as the row occurs.
        rows = rows.withColumn("version", F.xxhash64("text"))
        parts = []
        for k in range(passes):
            part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
            parts.append(_scan(rows, [tuple(r) for r in part.collect()], length, "text"))
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        found = union.groupBy("doc_id", "version").agg(
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_set("hit_ranges")).alias("hit_ranges"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
            (F.count("*") / passes).cast("int").alias("copies"),
        )
        found = found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copy", "copies")
    return _judge(found)


def _judge(found: DataFrame) -> DataFrame:
    def compute():
        def columns(values):
            hits = []
            for edges in values.to_pylist():
                pairs = _merged(list(zip(edges[::2], edges[1::2])))
                hits.append(sum(end - start for start, end in pairs))
            return [hits]

        return columns

    counted = add_columns(found, "hit_ranges", "n_hit bigint", compute).drop("hit_ranges")
    share = F.col("n_hit") * CONTAMINATED_SHARE >= F.col("n_words")
    return counted.select("doc_id", "n_words", "n_hit", "item_ids", ((F.col("n_hit") > 0) & share).alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold benchmark passages."""
    found = find_benchmark_passages(documents, benchmark).where("contaminated").select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti")
