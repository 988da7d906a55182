"""SentencePiece encoding and decoding by a streaming Viterbi search.

For models that score pieces, a text's ids are the segmentation with the highest
sum of scores. For models that merge pieces, they are the one segmentation in
which no two neighbours would have been merged differently: a path takes a piece
only if merging the text of this piece and the one before it ends in these two.
Both give the ids that the vocabulary's own library gives.

The search keeps only boundaries that a piece can still reach back to; as soon
as all surviving paths meet in one boundary, the ids before it are committed and
forgotten, so memory doesn't grow with the text.

Most vocabularies have no piece with a space after its front, or with letters
beside other characters, so paths also meet at such places. Equal stretches
between them always get equal ids, and the tasks remember those that they have
seen.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import chain
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
_NO_PIECE = (-1, -inf)
_NORMAL, _UNKNOWN, _USER_DEFINED, _UNUSED, _BYTE = 1, 2, 4, 5, 6
# Ways to cut a text into stretches, the finest first: before spaces and round letters, or before spaces only.
_LETTER = "A-Za-zÀ-ɏ"
_STRETCHES = [re.compile(rf"{SPACE}*(?:[{_LETTER}]+|[^{_LETTER}{SPACE}]+)|{SPACE}+"),
              re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")]
# Stretches and pairs of pieces that a task gathers before it starts anew, and the longest stretch worth remembering.
_REMEMBERED, _PAIRS, _SHORT = 250_000, 500_000, 48


class PieceCodec:
    """Encoder and decoder for one model file.

    Characters outside the vocabulary are spelled in byte pieces, or become the
    unknown id if the model has none. Models that rewrite characters before
    encoding are refused, since their texts can't be restored.
    """

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("the model rewrites texts before encoding them")
        self.merging = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        if self.merging and any(p.type in (_USER_DEFINED, _UNUSED) for p in proto.pieces):
            raise ValueError("pieces that merging skips or never splits are not supported")
        self.prefix = SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        self.pieces = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces)
                       if p.type in (_NORMAL, _USER_DEFINED)}
        # Which pieces and characters each piece may follow where merging, as far as known.
        self.apart: dict[str, dict[str, bool]] = {piece: {} for piece in self.pieces}
        self.pairs = 0
        # Finds the pieces that end at each place of a text, the longest first.
        self.matches = ahocorasick.Automaton()
        for piece, (_, score) in self.pieces.items():
            self.matches.add_word(piece, (piece, len(piece), self.apart[piece] if self.merging else score))
        self.matches.make_automaton()
        self.longest = max(map(len, self.pieces), default=1)
        # The finest cut that no piece crosses, if any.
        self.stretches = next((cut for cut in _STRETCHES if all(map(cut.fullmatch, self.pieces))), None)
        self.unknown_id = next((i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN), 0)
        self.unknown_score = min((s for _, s in self.pieces.values()), default=0.0) - 10
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.surface = [b"" for _ in proto.pieces]
        for piece, (i, _) in self.pieces.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.byte_ids.items():
            self.surface[i] = bytes([value])
        self.surface[self.unknown_id] = " ⁇ ".encode()
        self.step_ids = {piece: (i,) for piece, (i, _) in self.pieces.items()}
        self.seen: dict[str, bytes] = {}
        self.seen_before: dict[str, bytes] = {}

    def _spelled(self, character: str) -> tuple[int, ...]:
        """The ids of a character outside the vocabulary."""
        if len(self.byte_ids) == 256:
            return tuple(self.byte_ids[b] for b in character.encode())
        return (self.unknown_id,)

    def _gain(self, left: str, right: str) -> float:
        return self.pieces.get(left + right, _NO_PIECE)[1]

    def _merged(self, text: str) -> list[str]:
        """The parts of a short text after all merges, the best-scored and then the leftmost first."""
        parts = list(text)
        gains = [self._gain(a, b) for a, b in zip(parts, parts[1:], strict=False)]
        while gains and (best := max(gains)) > -inf:
            at = gains.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del gains[at]
            if at:
                gains[at - 1] = self._gain(parts[at - 1], parts[at])
            if at < len(gains):
                gains[at] = self._gain(parts[at], parts[at + 1])
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves just these two pieces of the text that they make together."""
        if self.pairs >= _PAIRS:
            for known in self.apart.values():
                known.clear()
            self.pairs = 0
        self.pairs += 1
        answer = self.apart[right][left] = self._merged(left + right) == ([left, right] if left else [right])
        return answer

    def _path(self, steps: list[str], end: int) -> list[int]:
        """Ids from the last committed boundary to ``end``, counted from there."""
        taken = []
        while end:
            step = steps[end]
            taken.append(step)
            end -= len(step)
        ids_of, spelled = self.step_ids.get, self._spelled
        return [i for step in reversed(taken) for i in ids_of(step) or spelled(step)]

    def _meeting(self, steps: list[str], scores: list[float] | None = None) -> int:
        """The boundary where the paths meet that a next piece may go on from, at any of the last boundaries."""
        alive = {i for i in range(max(0, len(steps) - self.longest), len(steps)) if not scores or scores[i] > -inf}
        while len(alive) > 1:
            latest = max(alive)
            alive.discard(latest)
            alive.add(latest - len(steps[latest]))
        return alive.pop()

    def search(self, text: str) -> Iterator[int]:
        """Ids of ``text``, in which spaces are written as ``▁``, each soon after it is certain."""
        return self._merging_search(text) if self.merging else self._scoring_search(text)

    def _merging_search(self, text: str) -> Iterator[int]:
        """The search where pieces are merged: a single path leads into each boundary.

        Once its last piece is found, the shorter ones that end there are passed over.
        """
        # The last step into each boundary from the last committed one on.
        steps = [""]
        committed = settled = 0
        check_at = patience = 4 * self.longest
        for last, (piece, size, known) in self.matches.iter(text):
            if last < settled:
                continue
            if last > settled:  # past characters that end no piece
                steps.extend(text[settled:last])
                settled = last
            if last > check_at:
                meeting = self._meeting(steps)
                if meeting:
                    yield from self._path(steps, meeting)
                    steps = steps[meeting:]
                    committed, patience = committed + meeting, 4 * self.longest
                else:
                    patience *= 2
                check_at = last + patience
            left = steps[last + 1 - size - committed]
            fits = known.get(left)
            if self._stay_apart(left, piece) if fits is None else fits:
                steps.append(piece)
                settled = last + 1
        steps.extend(text[settled:])
        yield from self._path(steps, len(steps) - 1)

    def _scoring_search(self, text: str) -> Iterator[int]:
        """The search where pieces have scores.

        Of paths with equal scores into a boundary, the one with the longest last piece stays.
        """
        pieces, unknown = self.pieces, self.unknown_score
        # The best path into each boundary from the last committed one on: its score and last step.
        scores, steps = [0.0], [""]
        committed = passed = 0
        patience = 4 * self.longest
        # The empty match at the end brings the search past characters that no piece holds.
        for last, (piece, size, score) in chain(self.matches.iter(text), ((len(text) - 1, ("", 0, 0.0)),)):
            if last >= passed:
                if last - committed > patience:
                    meeting = self._meeting(steps, scores)
                    if meeting:
                        yield from self._path(steps, meeting)
                        scores, steps = [s - scores[meeting] for s in scores[meeting:]], steps[meeting:]
                        committed, patience = committed + meeting, 4 * self.longest
                    else:
                        patience *= 2
                for character in text[passed:last + 1]:  # reached by a step over an unknown one, or not yet
                    scores.append(-inf if character in pieces else scores[-1] + unknown)
                    steps.append(character)
                passed = last + 1
            end = passed - committed
            start = end - size
            if start >= 0 and scores[start] + score > scores[end]:
                scores[end], steps[end] = scores[start] + score, piece
        yield from self._path(steps, len(steps) - 1)

    def _remember(self, stretch: str) -> bytes:
        ids = self.seen_before.get(stretch) or array("i", self.search(stretch)).tobytes()
        if len(stretch) <= _SHORT:
            if len(self.seen) >= _REMEMBERED:
                # Those that come again are taken over, so frequent ones stay known; the rest is forgotten next time.
                self.seen_before = self.seen.copy()
                self.seen.clear()
            self.seen[stretch] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; none for an empty or NULL one."""
        if not text:
            return np.empty(0, np.int32)
        marked = self.prefix + text.replace(" ", SPACE)
        if self.stretches is None:
            return np.fromiter(self.search(marked), np.int32)
        get, remember = self.seen.get, self._remember
        return np.frombuffer(b"".join([get(s) or remember(s) for s in self.stretches.findall(marked)]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


_codecs: dict[bytes, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    """The codec of this process, so that tasks run one after the other share what was seen."""
    if model not in _codecs:
        _codecs.clear()
        _codecs[model] = PieceCodec(model)
    return _codecs[model]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, n_ids, restored) for every document.

    docs: columns doc_id and text; others are ignored, repeated rows stay.
    model_file: a SentencePiece model that the Spark driver can read.
    ids: array of int, empty for NULL and empty texts. restored: whether
    decoding the ids gives back exactly the text (NULL counts as empty).
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [t.as_py() or "" for t in part.column(1)]
                ids = [codec.encode(t) for t in texts]
                lengths = np.array([len(i) for i in ids], np.int32)
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(lengths),
                     pa.array([codec.decode(i) == t for i, t in zip(ids, texts, strict=True)])],
                    ["doc_id", "ids", "n_ids", "restored"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids array<int>, n_ids int, restored boolean")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) from (doc_id, ids); NULL ids give an empty text."""
    with open(model_file, "rb") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            texts = [codec.decode(np.array(ids.as_py() or [], np.int32)) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
