"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The models are byte-pair models: encoding merges the adjacent pair with the best
score again and again. The automaton holds all pieces of a model. One pass over a
text reports, at each position, every piece that ends there. Exactly one of them
ends the merged text up to that position: the one that merging would leave apart
from the piece before it. The way back from the end is the encoding. Characters
without a piece become byte pieces.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendstate.llm.columns import add_columns

SPACE = "▁"
SEPARATOR = "\0"
NEVER = float("-inf")
LONE_BYTE = re.compile("[\udc80-\udcff]")
REMEMBERED_WORDS = 400_000
REMEMBERED_PAIRS = 1_000_000


class PieceCodec:
    """Encodes and decodes texts with the pieces and scores of a byte-pair model."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        described = ModelProto.FromString(model)
        if described.trainer_spec.model_type != TrainerSpec.BPE:
            raise ValueError("the model has no merge order: only byte-pair models can be used")
        if any(p.type == ModelProto.SentencePiece.USER_DEFINED for p in described.pieces):
            raise ValueError("models with user-defined pieces can't be used")
        self.model = SentencePieceProcessor(model_proto=model)
        numbers = range(self.model.get_piece_size())
        self.pieces = [self.model.id_to_piece(n) for n in numbers]
        self.bytes_from = self.pieces.index("<0x00>")
        # What each piece stands for. Bytes that are only part of a character are
        # held as lone surrogates until the text is complete.
        self.decoded = [piece.replace(SPACE, " ") for piece in self.pieces]
        for byte in range(256):
            self.decoded[self.bytes_from + byte] = bytes([byte]).decode("utf-8", "surrogateescape")
        usable = {
            piece: n
            for n, piece in enumerate(self.pieces)
            if not (self.model.is_byte(n) or self.model.is_control(n) or self.model.is_unknown(n) or self.model.is_unused(n))
        }
        self.scores = {piece: self.model.get_score(n) for piece, n in usable.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, number in usable.items():
            self.automaton.add_word(piece, (len(piece), number, number * len(self.pieces)))
        self.automaton.make_automaton()
        self.apart: dict[int, bool] = {}
        self.growth: dict[int, tuple[list, list] | None] = {}
        # Where no piece reaches from one word into the next, a text's path is
        # made of its words' paths, and each distinct word needs only one.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in usable)
        self.line_ends = any("\n" in p for p in usable)
        self.prefix = len(self.model.normalize("x")) - 1
        self.words: dict[str, bytes] = {}

    def paths(self, texts: list[str]) -> list[bytes]:
        """Piece ids of each text, found in one pass.

        Texts must not hold a NUL character, which separates them.
        """
        text = SEPARATOR.join(texts)
        # The last piece of the text up to each position; None after a separator
        # or a character without a piece, which never merge. The spare place at the
        # end is what comes before the text.
        last = [None] * (len(text) + 1)
        apart = self.apart
        for end, piece in self.automaton.iter(text):
            if last[end] is None:
                before = last[end - piece[0]]
                if before is not None:
                    pair = before[2] + piece[1]
                    stays = apart.get(pair)
                    if stays is None:
                        stays = apart[pair] = self._stay_apart(before[1], piece[1])
                    if not stays:
                        continue
                last[end] = piece
        if len(apart) > REMEMBERED_PAIRS:
            apart.clear()
        paths, path, at = [], [], len(text) - 1
        while at >= 0:
            piece = last[at]
            if piece is not None:
                path.append(piece[1])
                at -= piece[0]
                continue
            if text[at] == SEPARATOR:
                paths.append(array("i", reversed(path)).tobytes())
                path = []
            else:
                path.extend(self.bytes_from + b for b in reversed(text[at].encode()))
            at -= 1
        paths.append(array("i", reversed(path)).tobytes())
        paths.reverse()
        return paths

    def _growth(self, number: int) -> tuple[list, list] | None:
        """How the first and the last part of a piece grow while its text is merged.

        For each part that comes up there, in order: the part, and the lowest score
        among the merges from its appearance until it is merged itself. None if
        merging the text doesn't yield the piece.
        """
        scores, parts = self.scores, [*self.pieces[number]]
        merges = [scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        firsts, lasts = [], []
        low_first = low_last = -NEVER
        while merges:
            # Of equal scores, the leftmost pair is merged.
            best = max(merges)
            if best == NEVER:
                return None
            at = merges.index(best)
            low_first, low_last = min(low_first, best), min(low_last, best)
            if at == 0:
                firsts.append((parts[0], low_first))
                low_first = -NEVER
            if at == len(merges) - 1:
                lasts.append((parts[-1], low_last))
                low_last = -NEVER
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del merges[at]
            if at:
                merges[at - 1] = scores.get(parts[at - 1] + parts[at], NEVER)
            if at < len(merges):
                merges[at] = scores.get(parts[at] + parts[at + 1], NEVER)
        return [*firsts, (parts[0], NEVER)], [*lasts, (parts[0], NEVER)]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of two pieces yields these two again.

        Each side merges by itself until a merge across the border has the best score.
        """
        for number in (left, right):
            if number not in self.growth:
                self.growth[number] = self._growth(number)
        if self.growth[left] is None or self.growth[right] is None:
            return False
        lasts, firsts = self.growth[left][1], self.growth[right][0]
        at_left = at_right = 0
        while True:
            (last, left_low), (first, right_low) = lasts[at_left], firsts[at_right]
            across = self.scores.get(last + first, NEVER)
            # Of equal scores, the leftmost pair is merged.
            if across > left_low and across >= right_low:
                return False
            if left_low == right_low == NEVER:
                return True
            if left_low >= right_low:
                at_left += 1
            else:
                at_right += 1

    def encode(self, text: str | None) -> bytes:
        """Piece ids of a whole text as native 32-bit integers; none if it is empty."""
        if not text:
            return b""
        parts = self.model.normalize(text).split(SEPARATOR)
        separator = array("i", [self.bytes_from]).tobytes()
        return separator.join([b"".join(self._encode_part(part)) for part in parts])

    def _encode_part(self, text: str) -> list[bytes]:
        if not self.by_word:
            return self.paths([text])
        if not self.line_ends:
            text = text.replace("\n", "\0\n\0")
        if SPACE * 2 in text:
            words = re.findall(f"{SPACE}+[^{SPACE}\0]*|[^{SPACE}\0]+", text)
        else:
            words = text.replace(SPACE, SEPARATOR + SPACE).split(SEPARATOR)
        known = self.words
        found = [known.get(word) for word in words]
        if None in found:
            new = list({word for word, ids in zip(words, found) if ids is None})
            fresh = dict(zip(new, self.paths(new)))
            found = [fresh[word] if ids is None else ids for word, ids in zip(words, found)]
            if len(known) + len(fresh) > REMEMBERED_WORDS:
                known.clear()
            known.update((word, ids) for word, ids in fresh.items() if len(word) < 64)
        return found

    def decode(self, ids) -> str:
        """The text of piece ids, without the space that encoding puts first."""
        text = "".join(map(self.decoded.__getitem__, ids))
        if LONE_BYTE.search(text):
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text[self.prefix :]


def encode_pieces(documents: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``documents`` with their texts encoded and decoded again.

    Adds ``piece_ids``, ``n_pieces`` and ``round_trip`` (whether the decoded text
    equals the original), and replaces the text by the decoded one. A null text
    stays null and has no pieces. The character U+2581 stands for a space in the
    model, so a text that holds it doesn't come back unchanged.
    """
    with open(model_file, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def compute():
        codec = PieceCodec(model.value)

        def columns(values):
            texts = values.to_pylist()
            coded = [codec.encode(t) for t in texts]
            flat = np.frombuffer(b"".join(coded), dtype=np.int32)
            lengths = [len(c) // 4 for c in coded]
            decoded = [
                None if t is None else codec.decode(np.frombuffer(c, dtype=np.int32).tolist())
                for t, c in zip(texts, coded)
            ]
            offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            return decoded, lists, lengths, [d == t for d, t in zip(decoded, texts)]

        return columns

    added = f"{text} string, piece_ids array<int>, n_pieces bigint, round_trip boolean"
    return add_columns(documents, text, added, compute)
