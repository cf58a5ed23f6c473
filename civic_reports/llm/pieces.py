"""SentencePiece encoding and decoding for whole batches of texts.

A text is first parted wherever two characters stand side by side in no piece; these units can be encoded on their own,
and a batch holds few different ones. Different units of equal length then advance together through a Viterbi search: at
every position the hashes of the substrings that end there are looked up among the sorted piece hashes, and a
maximum over the scores leaves a back pointer in each unit.

For vocabularies built by merging, the search also rules out neighbours that merging would have joined in another way,
so its result is the one sequence that the merges produce. Characters that no piece covers become byte pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_reports.llm.words import BASE, mix, powers, running_sums, text_blocks

SPACE = 0x2581
#: Units of more letters are searched one by one, in stretches of so many letters.
LONG_UNIT = 4096
#: Encoded units that a Python worker remembers before it starts afresh.
MEMORY = 1_000_000
#: Bytes of text encoded at once: the more, the fewer units are new in each block.
ENCODED_BLOCK = 1 << 21
FILTER_BITS = np.uint64(20)

#: What a worker keeps from task to task: for the vocabulary last used, its tables and the units encoded so far.
_worker_state: dict[int, dict] = {}

_ENCODED = "doc_id long, n_tokens long, token_ids array<int>, restored boolean"


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _codes(points: np.ndarray) -> np.ndarray:
    return mix(points.astype(np.uint64) + np.uint64(1))


def _last_merge(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The two parts that merging joins last to make `piece`, or None if it ends in something else."""
    parts = list(piece)
    while len(parts) > 1:
        best = min(range(len(parts) - 1), key=lambda i: (rank.get(parts[i] + parts[i + 1], 1 << 60), i))
        if parts[best] + parts[best + 1] not in rank:
            return None
        if len(parts) == 2:
            return parts[0], parts[1]
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return None


@dataclass
class PieceVocabulary:
    """A piece model as arrays; `read_pieces` makes one from a file.

    Pieces are numbered by their sorted hashes. `ids`, `scores`, `ranks` (of the merge that makes it; -1 for single
    characters), `left` and `right` (its parts) are in that order.
    """

    texts: list[str]
    byte_ids: np.ndarray
    keys: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    merged: bool
    ranks: np.ndarray
    left: np.ndarray
    right: np.ndarray
    alphabet: np.ndarray
    joins: np.ndarray

    @cached_property
    def _name(self) -> int:
        return hash((self.keys.tobytes(), self.ids.tobytes()))

    @property
    def _state(self) -> dict:
        name = self._name
        if name not in _worker_state:
            _worker_state.clear()
            letters = np.zeros(0x110000, np.uint16)
            letters[self.alphabet] = np.arange(1, len(self.alphabet) + 1)
            joins = np.zeros((len(self.alphabet) + 1) ** 2, bool)
            joins[self.joins] = True
            _worker_state[name] = {"letters": letters, "joins": joins, "pairs": (np.zeros(1 << 20, np.int64), np.zeros(1 << 20, bool)),
                                   "keys": np.zeros(0, np.uint64), "begin": np.zeros(0, np.int64),
                                   "length": np.zeros(0, np.int64), "tokens": np.zeros(0, np.int32)}
        return _worker_state[name]

    @cached_property
    def _filter(self) -> np.ndarray:
        """Which leading bits the keys have: most substrings are no pieces and need no search."""
        bits = np.zeros(1 << int(FILTER_BITS), bool)
        bits[self.keys >> (np.uint64(64) - FILTER_BITS)] = True
        return bits

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The pieces with these hashes, -1 where there is none."""
        out = np.full(len(hashes), -1)
        likely = np.flatnonzero(self._filter[hashes >> (np.uint64(64) - FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.keys, hashes[likely]), len(self.keys) - 1)
        out[likely] = np.where(self.keys[at] == hashes[likely], at, -1)
        return out

    def neighbours(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging can leave piece `b` right after piece `a`; answers are remembered by pair."""
        asked, answers = self._state["pairs"]
        pair = (a << 32 | b) + 1
        slot = (pair.astype(np.uint64) * BASE >> np.uint64(44)).astype(np.int64)
        open_ = np.flatnonzero(asked[slot] != pair)
        out = answers[slot]
        if len(open_):
            different, first, which = np.unique(pair[open_], return_index=True, return_inverse=True)
            found = self._can_meet(a[open_[first]], b[open_[first]])
            out[open_] = found[which]
            place = slot[open_[first]]
            place, one = np.unique(place, return_index=True)
            asked[place], answers[place] = different[one], found[one]
        return out

    def _can_meet(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging can leave piece `b` right after piece `a`.

        Both pieces are taken apart again, the later merge first; if at some point the parts that touch would have
        been merged with each other before, the pair can't occur.
        """
        good = np.ones(len(a), bool)
        limit = np.full(len(a), np.iinfo(np.int64).max)
        open_ = np.arange(len(a))
        a, b = a.copy(), b.copy()
        power = powers(64)[0]
        while len(open_):
            joined = self.find(self.keys[a] + self.keys[b] * power[self.lengths[a]])
            bad = (joined >= 0) & (self.ranks[joined] < limit)
            good[open_[bad]] = False
            undo_left = self.ranks[a] > self.ranks[b]
            on = ~bad & ((self.ranks[a] >= 0) | (self.ranks[b] >= 0))
            limit = np.where(undo_left, self.ranks[a], self.ranks[b] + 1)[on]
            a, b = np.where(undo_left, self.right[a], a)[on], np.where(undo_left, b, self.left[b])[on]
            open_ = open_[on]
        return good

    def _search(self, sums: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
        """Pieces of units of one length, one row each, from the end and filled up with -1."""
        inverse = powers(len(sums))[1]
        n = len(start)
        best = np.full((n, length + 1), -np.inf)
        best[:, 0] = 0
        piece = np.full((n, length + 1), -1)
        for end in range(1, length + 1):
            for begin in range(max(0, end - int(self.lengths.max())), end):
                found = self.find((sums[start + end] - sums[start + begin]) * inverse[start + begin])
                at = np.flatnonzero((found >= 0) & (best[:, begin] > -np.inf))
                if begin and self.merged and len(at):
                    at = at[self.neighbours(piece[at, begin], found[at])]
                score = best[at, begin] + self.scores[found[at]]
                better = score > best[at, end]
                best[at[better], end] = score[better]
                piece[at[better], end] = found[at[better]]
        out, where = np.full((n, length), -1), np.full(n, length)
        for k in range(length):
            on = np.flatnonzero(where > 0)
            if not len(on):
                break
            out[on, k] = piece[on, where[on]]
            where[on] -= self.lengths[out[on, k]]
        return out

    def _search_long(self, sums: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
        """As `_search`, for units of very many letters, of which there are few: one unit after the other.

        The pieces in a stretch of the unit are looked up at once, and the way through it visits only places where one ends.
        """
        inverse, out = powers(len(sums))[1], np.full((len(start), length), -1)
        for row, at in enumerate(start.tolist()):
            best, piece, can_meet = [0.0] + [-np.inf] * length, [-1] * (length + 1), {}
            for low in range(0, length, LONG_UNIT):
                steps = []
                for size in np.unique(self.lengths).tolist():
                    end = np.arange(max(low + 1, size), min(low + LONG_UNIT, length) + 1)
                    begin = at + end - size
                    found = self.find((sums[begin + size] - sums[begin]) * inverse[begin])
                    steps.append(np.stack([end, end - size, found])[:, found >= 0])
                steps = np.concatenate(steps, axis=1)
                steps = steps[:, np.lexsort((steps[1], steps[0]))]
                for end, begin, new, gain in zip(*steps.tolist(), self.scores[steps[2]].tolist()):
                    if best[begin] + gain <= best[end]:
                        continue
                    if begin and self.merged:
                        pair = piece[begin], new
                        if pair not in can_meet:
                            can_meet[pair] = bool(self.neighbours(np.array(pair[:1]), np.array(pair[1:]))[0])
                        if not can_meet[pair]:
                            continue
                    best[end], piece[end] = best[begin] + gain, new
            where = length
            for k in range(length):
                if where <= 0:
                    break
                out[row, k] = piece[where]
                where -= int(self.lengths[piece[where]])
        return out

    def _encode_units(self, points: np.ndarray, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(token ids of all units in turn, their number for each unit)."""
        units, counts, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        lengths = end - start
        covered = self.find((sums[start + 1] - sums[start]) * powers(len(sums))[1][start]) >= 0
        for i in np.flatnonzero(~covered).tolist():
            tokens.append(self.byte_ids[np.frombuffer(chr(points[start[i]]).encode("utf-8", "surrogatepass"), np.uint8)])
            units.append([i])
            counts.append([len(tokens[-1])])
        for length in np.unique(lengths[covered]).tolist():
            same = np.flatnonzero(covered & (lengths == length))
            rows = max(1, (1 << 20) // length)
            for low in range(0, len(same), rows):
                search = self._search_long if length > LONG_UNIT else self._search
                found = search(sums, start[same[low : low + rows]], length)[:, ::-1]
                tokens.append(self.ids[found[found >= 0]])
                units.append(same[low : low + rows])
                counts.append((found >= 0).sum(1))
        order, count = np.argsort(np.concatenate(units)), np.concatenate(counts)
        begin = np.cumsum(count) - count
        return np.concatenate(tokens).astype(np.int32)[_spans(begin[order], count[order])], count[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(token ids, bounds of the texts among them) for texts of UTF-8 that stand one after the other."""
        text_starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        points = _code_points(data.tobytes().decode("utf-8", "replace"))
        full = np.flatnonzero(np.diff(text_starts))
        points = np.insert(np.where(points == 0x20, SPACE, points), text_starts[full], SPACE)
        shift = np.zeros(len(text_starts), np.int64)
        shift[full + 1] = 1
        text_starts = text_starts + np.cumsum(shift)
        if not len(points):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        state = self._state
        letter = state["letters"][points].astype(np.int64)
        parted = np.ones(len(points) + 1, bool)
        parted[1:-1] = ~state["joins"][letter[:-1] * (len(self.alphabet) + 1) + letter[1:]]
        parted[text_starts] = True
        bounds = np.flatnonzero(parted)
        start, end = bounds[:-1], bounds[1:]
        sums = running_sums(_codes(points))
        hashes = mix((sums[end] - sums[start]) * powers(len(sums))[1][start])
        different, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(state["keys"]) + len(different) > MEMORY:
            state |= {name: state[name][:0] for name in ("keys", "begin", "length", "tokens")}
        at = np.searchsorted(state["keys"], different)
        new = np.ones(len(different), bool)
        old = np.flatnonzero(at < len(state["keys"]))
        new[old] = state["keys"][at[old]] != different[old]
        if new.any():
            more, counts = self._encode_units(points, sums, start[first[new]], end[first[new]])
            for name, values in (("keys", different[new]), ("begin", len(state["tokens"]) + np.cumsum(counts) - counts), ("length", counts)):
                state[name] = np.insert(state[name], at[new], values)
            state["tokens"] = np.concatenate([state["tokens"], more])
            at = np.searchsorted(state["keys"], different)
        unit = at[which]
        length = state["length"][unit]
        done = np.concatenate([[0], np.cumsum(length)])
        return state["tokens"][_spans(state["begin"][unit], length)], done[np.searchsorted(start, text_starts)]

    def decode(self, tokens: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of runs of token ids. Control pieces stand for nothing; bytes that are no UTF-8 become U+FFFD."""
        state = self._state
        if "bytes" not in state:
            made = [t.replace(chr(SPACE), " ").encode("utf-8", "surrogatepass") for t in self.texts]
            for value, i in enumerate(self.byte_ids.tolist()):
                made[i] = bytes([value])
            size = np.array([len(b) for b in made])
            state["bytes"] = np.frombuffer(b"".join(made), np.uint8), np.cumsum(size) - size, size
        data, begin, size = state["bytes"]
        done = np.concatenate([[0], np.cumsum(size[tokens])])[bounds]
        joined = data[_spans(begin[tokens], size[tokens])].tobytes()
        texts = [joined[a:b].decode("utf-8", "replace") for a, b in zip(done[:-1].tolist(), done[1:].tolist())]
        return [t[1:] if t.startswith(" ") else t for t in texts]


def _spans(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions of runs that begin at `begin`, one run after the other."""
    return np.arange(int(length.sum())) + np.repeat(begin - (np.cumsum(length) - length), length)


def read_pieces(path: str) -> PieceVocabulary:
    """Read a SentencePiece model file on the driver. The model must have byte pieces and keep texts as they are."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    probe = "  a  ﬁ\n"
    if model.decode(model.encode(probe)) != probe:
        raise ValueError(f"{path}: the model changes texts or has no byte pieces")
    size = model.get_piece_size()
    texts = [model.id_to_piece(i) for i in range(size)]
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    scores = {texts[i]: model.get_score(i) for i in normal}
    merged = all(s == round(s) for s in scores.values())
    longer = sorted((t for t in scores if len(t) > 1), key=lambda t: -scores[t])
    rank, previous = {}, None
    for t in longer:  # equal scores share a rank
        rank[t] = rank[previous] if previous and scores[previous] == scores[t] else len(rank)
        previous = t
    parts = {t: _last_merge(t, rank) for t in longer} if merged else {}
    kept = [i for i in normal if len(texts[i]) == 1 or not merged or parts[texts[i]]]
    raw = np.array([running_sums(_codes(_code_points(texts[i])))[-1] for i in kept], np.uint64)
    order = np.argsort(raw)
    kept = [kept[i] for i in order]
    place = {texts[i]: k for k, i in enumerate(kept)}
    split = [parts.get(texts[i]) or (texts[i], texts[i]) for i in kept]
    alphabet = np.unique(_code_points("".join(scores)))
    joins = set()
    for t in longer:
        letters = np.searchsorted(alphabet, _code_points(t)) + 1
        joins.update((letters[:-1] * (len(alphabet) + 1) + letters[1:]).tolist())
    for i in range(size):
        if model.is_control(i) or model.is_unknown(i):
            texts[i] = ""
    return PieceVocabulary(
        texts, byte_ids, raw[order], np.array([len(texts[i]) for i in kept]), np.array(kept, np.int32),
        np.array([scores[texts[i]] for i in kept]), merged, np.array([rank.get(texts[i], -1) for i in kept]),
        np.array([place.get(a, -1) for a, _ in split]), np.array([place.get(b, -1) for _, b in split]), alphabet,
        np.array(sorted(joins)))


def encode_documents(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """`doc_id`, `n_tokens`, `token_ids` and `restored` of every row of `docs`, of which `doc_id` and `text` are read.

    `restored` says whether decoding the ids gives the text again; it is false only for texts with a character that the
    vocabulary uses as its blank. Null and empty texts have no tokens. No beginning or end marks are added.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch.column(1), ENCODED_BLOCK):
                tokens, bounds = vocabulary.encode(data, offsets)
                texts = [t.encode("utf-8", "surrogatepass") for t in vocabulary.decode(tokens, bounds)]
                whole, ends = data.tobytes(), offsets.tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(tokens)),
                     pa.array([t == whole[a:b] for t, a, b in zip(texts, ends[:-1], ends[1:])], pa.bool_())],
                    names=["doc_id", "n_tokens", "token_ids", "restored"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, _ENCODED)


def decode_documents(encoded: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """`doc_id` and `text` of rows of `doc_id` and `token_ids`. A null list gives an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1).fill_null([])
            lengths = np.diff(np.asarray(lists.offsets))
            texts = vocabulary.decode(np.asarray(lists.flatten()), np.concatenate([[0], np.cumsum(lengths)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")).mapInArrow(decode, "doc_id long, text string")
