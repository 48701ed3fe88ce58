"""Encoding and decoding with a SentencePiece vocabulary, with the n best segmentations of a text.

The pieces that fit into a text span a lattice.  A forward pass (Viterbi) finds the best score from the
start to every place.  A search from the end backwards uses these scores as its estimate of what is
still to come; they are exact, so complete segmentations leave the queue best first (A*).

No piece goes on beyond the white space before a word, nor joins, say, a letter to a comma.  So a text
is a chain of units, each with a lattice of its own; frequent units are solved once, and new units of plain
characters many at a time.  The n best texts are put together from the n best of each unit.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm.storage import read_table
from eventlearn.llm.words import small_batches

SPACE = "▁"
#: Solved units that a Python worker remembers.
REMEMBERED = 300_000
#: Units of so many characters are not remembered.
LONG_UNIT = 64
#: Characters of the texts whose new units are solved together.
TOGETHER = 500_000
PLAIN = 160
VOCABULARY = "piece_bpe_32k.model"
#: Segmentations of a text that are listed, the best one included.
BEST = 5


class _Solved(dict):
    """Solved units; one that is asked for and missing is solved, and kept if it is short."""

    def __init__(self, solve: Callable[[str], Any]):
        super().__init__()
        self.solve = solve

    def __missing__(self, unit: str) -> Any:
        found = self.solve(unit)
        if len(unit) < LONG_UNIT:
            self[unit] = found
        return found


def _units(pieces: Iterable[str]) -> re.Pattern:
    """Cuts a text where no piece can go across: before white space, and between characters of two groups.

    Characters that are neighbours in a piece belong to one group; those that have none stand alone.
    """
    group: dict[str, set[str]] = {}
    for piece in pieces:
        for a, b in zip(piece, piece[1:]):
            if SPACE not in (a, b) and group.setdefault(a, {a}) is not group.setdefault(b, {b}):
                group[a] |= group[b]
                group.update(dict.fromkeys(group[b], group[a]))
    groups = ["".join(map(re.escape, sorted(g))) for g in {id(g): g for g in group.values()}.values()]
    groups.sort(key=len, reverse=True)
    runs = "|".join([*(f"[{g}]+" for g in groups), f"[^{SPACE}]"])
    return re.compile(f"{SPACE}*(?:{runs})|{SPACE}+", re.DOTALL)


class _PlainPieces:
    """The pieces of plain characters, as a table that leads from beginning to beginning of a piece.

    Plain are the ``PLAIN`` most frequent characters that are pieces themselves.  State 0 is no beginning of a
    piece, state 1 the empty one.
    """

    def __init__(self, beginnings: dict[str, float], pieces: dict[str, tuple[int, float]]):
        letters = [c for c, _ in Counter("".join(pieces)).most_common() if c in pieces][:PLAIN]
        self.column = np.zeros(max(map(ord, letters), default=0) + 1, np.int16)
        self.column[[ord(c) for c in letters]] = np.arange(len(letters))
        self.only = re.compile(f"[{re.escape(''.join(letters))}]+" if letters else "(?!)").fullmatch
        state = {"": 1} | {b: i for i, b in enumerate(filter(self.only, beginnings), 2)}
        self.next = np.zeros((len(state) + 1, len(letters)), np.int32)
        self.score = np.full(len(state) + 1, -np.inf)
        self.id = np.zeros(len(state) + 1, np.uint16)
        for beginning, i in state.items():
            if beginning:
                self.next[state[beginning[:-1]], self.column[ord(beginning[-1])]] = i
            if beginning in pieces:
                self.id[i], self.score[i] = pieces[beginning]


class PieceLattice:
    """The lattice of one vocabulary; ``model`` is the file's content."""

    def __init__(self, model: bytes, best: int = 1):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        self.pieces = {vocabulary.id_to_piece(i): (i, vocabulary.get_score(i)) for i in ids
                       if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))}
        self.bytes = {int(vocabulary.id_to_piece(i)[3:5], 16): i for i in ids if vocabulary.is_byte(i)}
        self.text = {i: p.encode() for p, (i, _) in self.pieces.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.longest = max(map(len, self.pieces))
        self.unknown = min((s for _, s in self.pieces.values() if s > -1e8), default=0.0) - 10.0
        self.units = _units(self.pieces)
        self.best = best
        # score and ids of a unit's best segmentation, and what the second best loses
        self.known = _Solved(self.solve_best)
        self.ways = _Solved(lambda unit: self.solve(unit, best))
        # the score of every beginning of a piece, lowest if it is no piece itself
        self.beginnings = ({p[:i]: float("-inf") for p in self.pieces for i in range(1, len(p))}
                           | {p: score for p, (_, score) in self.pieces.items()})
        self.plain = _PlainPieces(self.beginnings, self.pieces)

    def solve(self, unit: str, n: int) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of a unit: score and piece ids, two bytes each."""
        get, size, nothing = self.beginnings.get, len(unit), float("-inf")
        ahead = [0.0] + [nothing] * size  # best score from the start to each place
        edges: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]  # by end: start, score
        for start in range(size):
            so_far = ahead[start]
            if get(unit[start], nothing) == nothing:  # written as bytes
                edges[start + 1].append((start, self.unknown))
                ahead[start + 1] = max(ahead[start + 1], so_far + self.unknown)
            for end in range(start + 1, size + 1):
                score = get(unit[start:end])
                if score is None:
                    break
                if score > nothing:
                    edges[end].append((start, score))
                    if so_far + score > ahead[end]:
                        ahead[end] = so_far + score
        # of equal estimates the newest goes first, or a long run of one character would have all its ways tried
        queue, found, order = [(-ahead[size], 0, size, 0.0, None)], [], 0
        while queue and len(found) < n:
            estimate, _, place, done, path = heapq.heappop(queue)
            if place == 0:
                ids, start = array("H"), 0
                while path:
                    end, path = path
                    piece = self.pieces.get(unit[start:end])
                    ids.extend([piece[0]] if piece else [self.bytes[b] for b in unit[start].encode()])
                    start = end
                found.append((-estimate, ids.tobytes()))
                continue
            for start, score in edges[place]:
                order -= 1
                heapq.heappush(queue, (-(ahead[start] + score + done), order, start, done + score, (place, path)))
        return found

    def solve_best(self, unit: str) -> tuple[float, bytes, float]:
        """Score and piece ids of a unit's best segmentation, and what the second best loses, by a forward pass."""
        get, size, nothing = self.beginnings.get, len(unit), float("-inf")
        ahead, second, back = [0.0] + [nothing] * size, [nothing] * (size + 1), [0] * (size + 1)
        for start in range(size):
            so_far, behind, end = ahead[start], second[start], start + 1
            score = get(unit[start])
            if score is None or score == nothing:  # written as bytes
                score = self.unknown
            while score is not None:
                if score > nothing:
                    total = so_far + score
                    if total > ahead[end]:
                        second[end] = max(ahead[end], behind + score)
                        ahead[end], back[end] = total, start
                    elif total > second[end]:
                        second[end] = total
                end += 1
                score = get(unit[start:end]) if end <= size else None
        place, ids = size, []
        while place:
            start = back[place]
            piece = self.pieces.get(unit[start:place])
            ids.extend([piece[0]] if piece else [self.bytes[b] for b in reversed(unit[start].encode())])
            place = start
        return ahead[size], array("H", ids[::-1]).tobytes(), ahead[size] - second[size]

    def solve_many(self, units: list[str]) -> Iterator[tuple[float, bytes, float]]:
        """``solve_best`` of each unit; all are plain, and longer ones come first.  They take each step together."""
        plain, n = self.plain, len(units)
        size = np.fromiter(map(len, units), np.int64, n)
        letters = plain.column[np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)]
        begin, longest = np.cumsum(size) - size, int(size[0])
        ahead, second = np.full((longest + 1, n), -np.inf), np.full((longest + 1, n), -np.inf)
        back, piece = np.zeros((longest + 1, n), np.int64), np.zeros((longest + 1, n), np.uint16)
        ahead[0] = 0.0
        for start in range(longest):
            unit, end = np.arange(np.searchsorted(-size, -start)), start
            state = np.ones(len(unit), np.int32)
            while len(unit):
                state = plain.next[state, letters[begin[unit] + end]]
                end += 1
                score = plain.score[state]
                total, best = ahead[start, unit] + score, ahead[end, unit]
                better = total > best
                second[end, unit] = np.where(better, np.maximum(best, second[start, unit] + score),
                                             np.maximum(second[end, unit], total))
                won = unit[better]
                ahead[end, won], back[end, won], piece[end, won] = total[better], start, plain.id[state[better]]
                on = (state > 0) & (size[unit] > end)
                unit, state = unit[on], state[on]
        ids, place, unit, column = np.zeros((n, longest), np.uint16), size.copy(), np.arange(n), longest
        count = np.zeros(n, np.int64)
        while len(unit):
            column -= 1
            ids[unit, column] = piece[place[unit], unit]
            place[unit] = back[place[unit], unit]
            count[unit] += 1
            unit = unit[place[unit] > 0]
        data, ends = ids.tobytes(), 2 * longest * np.arange(1, n + 1)
        score = ahead[size, np.arange(n)]
        return zip(score.tolist(), [data[a:b] for a, b in zip((ends - 2 * count).tolist(), ends.tolist())],
                   (score - second[size, np.arange(n)]).tolist())

    def encode_all(self, texts: Iterable[str]) -> Iterator[list[tuple[float, array]]]:
        """``encode`` of each text."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(self.units.findall((" " + text).replace(" ", SPACE)) if text else [])
            size += len(text)
            if size >= TOGETHER:
                yield from self._encode_units(waiting)
                waiting, size = [], 0
        yield from self._encode_units(waiting)

    def _encode_units(self, texts: list[list[str]]) -> Iterator[list[tuple[float, array]]]:
        if len(self.known) + len(self.ways) > REMEMBERED:
            self.known.clear()
            self.ways.clear()
        new = set().union(*texts).difference(self.known)
        plain = sorted((u for u in new if len(u) < LONG_UNIT and self.plain.only(u)), key=len, reverse=True)
        if plain:
            self.known.update(zip(plain, self.solve_many(plain)))
        return map(self._best_texts, texts)

    def encode(self, text: str) -> list[tuple[float, array]]:
        """The best segmentations of ``text``, best first; an empty text has one without pieces."""
        return next(self.encode_all([text]))

    def _best_texts(self, units: list[str]) -> list[tuple[float, array]]:
        scores, parts, losses = zip(*map(self.known.__getitem__, units)) if units else ((), (), ())
        total = sum(scores)
        if self.best == 1:
            return [(total, array("H", b"".join(parts)))]
        # only the units whose second best loses least can differ
        places = sorted(i for loss, i in heapq.nsmallest(self.best - 1, zip(losses, count())) if loss < math.inf)
        between = [b"".join(parts[a + 1: b]) for a, b in zip([-1, *places], [*places, len(parts)])]
        return list(self._ranked([self.ways[units[i]] for i in places], between, total))

    def _ranked(self, ways: list[list[tuple[float, bytes]]], between: list[bytes],
                total: float) -> Iterator[tuple[float, array]]:
        """The best texts: one of the ``ways`` for each unit that can differ, in the order of what they lose."""
        first = (0,) * len(ways)
        queue, seen, given = [(0.0, first)], {first}, 0
        while queue and given < self.best:
            loss, picked = heapq.heappop(queue)
            chosen = (way[c][1] + rest for way, c, rest in zip(ways, picked, between[1:]))
            yield total - loss, array("H", b"".join([between[0], *chosen]))
            given += 1
            for k, c in enumerate(picked):
                further = (*picked[:k], c + 1, *picked[k + 1:])
                if c + 1 < len(ways[k]) and further not in seen:
                    seen.add(further)
                    heapq.heappush(queue, (loss + ways[k][c][0] - ways[k][c + 1][0], further))

    def decode(self, ids: array) -> str:
        """The text that was encoded."""
        return b"".join(map(self.text.__getitem__, ids)).decode().replace(SPACE, " ")[1:]


@lru_cache(maxsize=1)
def _lattice(model: bytes, best: int) -> PieceLattice:
    """A lattice that lives as long as its Python worker, so later tasks find units solved by earlier ones."""
    return PieceLattice(model, best)


def encoded(docs: DataFrame, model_path: str, best: int = BEST) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``pieces`` (ids), ``score`` and ``decoded``, the text read back.

    ``others`` holds the next best segmentations, ``best`` - 1 at most, best first.  A null text has no pieces and
    stays null.  The vocabulary file is sent to the executors.  A text that has the vocabulary's own mark
    for a space comes back with a space there, as in any SentencePiece round trip.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), "rb") as file:
            lattice = _lattice(file.read(), best)
        for batch in small_batches(batches):
            texts = batch.column("text").to_pylist()
            found = list(lattice.encode_all(t or "" for t in texts))
            yield pa.record_batch([
                batch.column("doc_id"),
                _lists([f[0][1] for f in found]), pa.array([f[0][0] for f in found], pa.float64()),
                pa.array([None if t is None else lattice.decode(f[0][1]) for t, f in zip(texts, found)], pa.string()),
                pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(f) - 1 for f in found)]), pa.int32()),
                                         _lists([ids for f in found for _, ids in f[1:]]))],
                ["doc_id", "pieces", "score", "decoded", "others"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, pieces array<int>, score double, decoded string, others array<array<int>>")


def _lists(rows: list[array]) -> pa.Array:
    """Rows of ids as one list column, without a Python object for each id."""
    offsets, values = array("i", [0]), array("H")
    for ids in rows:
        values.extend(ids)
        offsets.append(len(values))
    return pa.ListArray.from_arrays(pa.array(memoryview(offsets), pa.int32()),
                                    pa.array(memoryview(values), pa.uint16()).cast(pa.int32()))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every whole document, its next best segmentations, and a checksum of the decoded text."""
    pieces = encoded(read_table(spark, data_dir, "documents"), vocabulary_path())
    return pieces.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "score", "pieces", "others",
                         F.sha2("decoded", 256).alias("decoded_sha256"))
