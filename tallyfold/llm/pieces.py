"""Encoding text into the ids of a SentencePiece BPE model, and back, exactly as the library does.

The library merges the best-scored pair of neighbouring pieces until none is left. The same result
is found here from left to right: take the longest piece that starts at the current position, keep
it if it is compatible with the piece before it, else try the next shorter one, and step back when
none fits. Two neighbours are compatible if merging their joined text from single characters gives
those two pieces again. Positions from which no way led on are marked in a bit field, so none is
tried twice.

Nothing merges across words or lines, so a text is cut there into stretches, and thousands of them are
encoded side by side in numpy: an automaton reads all of them backwards to find the longest pieces, then
each stretch takes one step on or back in every round.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
NEVER = float("-inf")
#: Checked pairs of pieces that a worker keeps.
PAIRS_KEPT = 500_000
#: Characters of the longest stretch encoded side by side with others, and how many others make it pay.
LONGEST = 64
SIDE_BY_SIDE = 32
#: Characters encoded at a time.
PORTION = 500_000


class Table:
    """Numbers by number, looked up many at a time: an open hash table. No key is 0, no value negative."""

    _FACTOR = np.uint32(0x9E3779B1)

    def __init__(self, room: int):
        self._bits = (4 * room).bit_length()
        self.room = room
        self.clear()

    def clear(self) -> None:
        self._keys, self._values = np.zeros(2**self._bits, np.uint32), np.full(2**self._bits, -1, np.int32)
        self.held = 0

    def put(self, keys: np.ndarray, values: list[int]) -> None:
        """Adds new keys, each of them once."""
        keys = keys.astype(np.uint32)
        for key, slot, value in zip(keys.tolist(), self._slots(keys).tolist(), values):
            while self._keys[slot]:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._values[slot] = key, value
        self.held += len(keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * self._FACTOR >> np.uint32(32 - self._bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key; -1 for those that are not there."""
        keys = keys.astype(np.uint32)
        slots = self._slots(keys)
        there = self._keys[slots]
        taken = np.flatnonzero((there != keys) & (there != 0))  # by another key: the next slots come in question
        while len(taken):
            slots[taken] = (slots[taken] + 1) % len(self._keys)
            found = there[taken] = self._keys[slots[taken]]
            taken = taken[(found != keys[taken]) & (found != 0)]
        return self._values[slots]


class Automaton:
    """Finds the longest word that starts at each place of many stretches of text (Aho-Corasick).

    Characters are given as numbers, 0 for those of no word. The automaton holds the words backwards, so
    that what it knows at a place depends only on what follows there.
    """

    def __init__(self, words: dict[str, int], codes: dict[str, int], none: int):
        self._width = len(codes) + 1
        steps: dict[int, int] = {}
        origin, ends = [(0, 0, 0)], {0: none}  # of each state: the one before, its character, its depth
        for word, value in words.items():
            state = 0
            for depth, code in enumerate(map(codes.__getitem__, reversed(word)), 1):
                before, state = state, steps.setdefault(state * self._width + code, len(origin))
                if state == len(origin):
                    origin.append((before, code, depth))
            ends[state] = value
        shorter, longest = [0] * len(origin), [none] * len(origin)
        for state in sorted(range(1, len(origin)), key=lambda s: origin[s][2]):
            before, code, _ = origin[state]
            while before and not shorter[state]:
                before = shorter[before]
                shorter[state] = steps.get(before * self._width + code, 0)
            longest[state] = ends.get(state, longest[shorter[state]])
        self._shorter, self._found, self._steps = np.array(shorter), np.array(longest), Table(len(steps))
        self._steps.put(np.array([*steps]), [*steps.values()])

    def longest_words(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each place in the given stretches of ``codes``, the longest word that starts there."""
        found = np.full(len(codes), self._found[0])
        at, states = ends - 1, np.zeros(len(ends), np.int64)
        while len(at):
            read = codes[at]
            new = self._steps.get(states * self._width + read)
            lost = np.flatnonzero((new < 0) & (states > 0))
            while len(lost):
                states[lost] = self._shorter[states[lost]]
                new[lost] = self._steps.get(states[lost] * self._width + read[lost])
                lost = lost[(new[lost] < 0) & (states[lost] > 0)]
            states = np.maximum(new, 0).astype(np.int64)
            found[at] = self._found[states]
            left = at > starts
            at, starts, states = at[left] - 1, starts[left], states[left]
        return found


class PieceEncoder:
    """One BPE model; ``encode`` gives ids, ``decode`` the text of a list of ids."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self._library
        size = lib.get_piece_size()
        special = lambda i: lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i)
        self._ids = {lib.id_to_piece(i): i for i in range(size) if not special(i)}
        self._score = {piece: lib.get_score(i) for piece, i in self._ids.items()}
        self._bytes = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self._found = ahocorasick.Automaton()
        # By id: text and length of each piece, and the longest piece that it begins with. The last
        # entry stands for a character that no piece holds.
        self._texts = [""] * (size + 1)
        self._sizes = [1] * (size + 1)
        self._shorter: list[int | None] = [None] * (size + 1)
        for piece, i in sorted(self._ids.items(), key=lambda item: len(item[0])):
            if self._merged(piece) == [piece]:
                self._found.add_word(piece, i)
                self._texts[i], self._sizes[i] = piece, len(piece)
                begins = (piece[:n] for n in range(len(piece) - 1, 0, -1))
                self._shorter[i] = next((self._ids[p] for p in begins if p in self._found), None)
        self._found.make_automaton()
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in self._ids):
            raise ValueError("the model merges across words or lines")
        if size > 2**16 - 2:
            raise ValueError("the model has too many pieces for pairs of them to be 32-bit numbers")
        # The same for many stretches at a time; here a last entry stands for no piece at all.
        self._size_of = np.array([*self._sizes, 0])
        self._next_shorter = np.array([size + 1 if i is None else i for i in [*self._shorter, None]])
        codes = {c: i for i, c in enumerate(sorted({c for piece in self._found for c in piece}), 1)}
        self._code_of = np.zeros(0x110000, np.int32)
        self._code_of[[ord(c) for c in codes]] = [*codes.values()]
        self._code_of[ord(" ")] = self._code_of[ord(SPACE)]
        self._automaton = Automaton({self._texts[i]: i for i in self._found.values()}, codes, size)
        self._digits = [str(i) for i in range(size)]
        # By the piece before and the next one: whether both stay, and which piece follows if the
        # next one is the longest there is.
        self._fits: dict[int, bool] = {}
        self._follows = Table(PAIRS_KEPT)

    def _merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-scored pair, leftmost first, again and again."""
        parts, score = list(text), self._score.get
        pairs = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while pairs:
            best = max(pairs)
            if best == NEVER:
                break
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(pairs):
                pairs[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts

    def _compatible(self, left: int, right: int) -> bool:
        """Whether two neighbours stay as they are; an unknown character never merges."""
        texts = [self._texts[left], self._texts[right]]
        return not all(texts) or self._merged("".join(texts)) == texts

    def _encoded(self, stretch: str) -> list[int]:
        """Pieces of one stretch by backtracking over the longest ones found at each position."""
        texts, sizes, unknown = self._texts, self._sizes, len(self._texts) - 1
        longest = [unknown] * len(stretch)
        for end, piece in self._found.iter(stretch):  # of those that start at one place, shorter first
            longest[end + 1 - sizes[piece]] = piece
        failed = bytearray(len(stretch) // 8 + 1)  # a bit for each position from which no way leads on
        ids: list[int] = []
        at, piece, last, base, fits = 0, longest[0], unknown, len(texts), self._fits.get
        while True:
            end = at + sizes[piece]
            fit = fits(last * base + piece)
            if fit is None:
                if len(self._fits) >= PAIRS_KEPT:
                    self._fits.clear()
                fit = self._fits[last * base + piece] = self._compatible(last, piece)
            if fit and not failed[end >> 3] >> (end & 7) & 1:
                ids.append(piece)
                if end == len(stretch):
                    break
                at, last, piece = end, piece, longest[end]
                continue
            piece = self._shorter[piece]
            while piece is None:  # a step back, to what begins the piece chosen before
                failed[at >> 3] |= 1 << (at & 7)
                at -= sizes[ids[-1]]
                piece = self._shorter[ids.pop()]
                last = ids[-1] if ids else unknown
        return ids

    def _following(self, pairs: np.ndarray) -> np.ndarray:
        """Of each pair, the longest piece that stays behind the first and begins the second.

        That is the entry for no piece if none does.
        """
        found = self._follows.get(pairs)
        new = np.unique(pairs[found < 0])
        if len(new):
            if self._follows.held + len(new) > self._follows.room:
                self._follows.clear()
                new = np.unique(pairs)
            followers = []
            for left, piece in zip(*(part.tolist() for part in divmod(new, len(self._size_of)))):
                while piece < len(self._texts) and not self._compatible(left, piece):
                    piece = int(self._next_shorter[piece])
                followers.append(piece)
            self._follows.put(new, followers)
            found = self._follows.get(pairs)
        return found

    def _side_by_side(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``_encoded`` for many stretches: where a piece starts, the piece, elsewhere -1; and the stretches not done."""
        longest, unknown = self._automaton.longest_words(codes, starts, ends), len(self._texts) - 1
        chosen = np.full(len(codes) + 1, -1)
        before = np.zeros(len(codes) + 1, np.int64)  # where a piece ends, its start
        failed = np.zeros(len(codes) + 1, bool)
        going, at, last, piece = np.arange(len(starts)), starts, np.full(len(starts), unknown), longest[starts]
        while len(going) > SIDE_BY_SIDE:
            taken = self._following(last * len(self._size_of) + piece)
            end = at + self._size_of[taken]
            stuck = taken == len(self._texts)
            on = ~stuck & ~failed[end]
            piece = self._next_shorter[taken]  # for those that may not end there
            chosen[at[on]], before[end[on]] = taken[on], at[on]
            if stuck.any():  # a step back, to what begins the piece chosen before
                here = at[stuck]
                failed[here] = True
                back = before[here]
                piece[stuck] = self._next_shorter[chosen[back]]
                chosen[back] = -1
                at[stuck] = back
                last[stuck] = np.where(back == starts[going[stuck]], unknown, chosen[before[back]])
            at, last = np.where(on, end, at), np.where(on, taken, last)
            left = ~on | (at < ends[going])
            going, at, last, piece, on = going[left], at[left], last[left], piece[left], on[left]
            piece = np.where(on, longest[at], piece)
        for i in going.tolist():
            chosen[starts[i] : ends[i]] = -1
        return chosen[:-1], going

    def ids_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and for each text where its own end; no begin or end ids."""
        joined = "".join([SPACE + text for text in texts if text])
        upto = np.cumsum([len(text) + 1 if text else 0 for text in texts])
        if not joined:
            return np.zeros(0, np.int64), upto
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        codes = self._code_of[points]
        mark, line = codes == self._code_of[ord(SPACE)], points == 10
        first = line | mark
        first[1:] = line[1:] | line[:-1] | (mark[1:] & ~mark[:-1])
        first[0] = first[upto[upto < len(points)]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(points))
        short = ends - starts <= LONGEST
        chosen, left = self._side_by_side(codes, starts[short], ends[short])
        alone = [np.flatnonzero(~short), np.flatnonzero(short)[left]]
        for i in np.concatenate(alone).tolist():
            ids = np.array(self._encoded(joined[starts[i] : ends[i]].replace(" ", SPACE)))
            sizes = self._size_of[ids]
            chosen[starts[i] + np.cumsum(sizes) - sizes] = ids
        places = np.flatnonzero(chosen >= 0)
        ids = chosen[places]
        count = np.zeros(len(points) + 1, np.int64)
        count[places + 1] = 1
        unknown = ids == len(self._texts) - 1
        if unknown.any():  # the bytes of each unknown character in its place
            spelled = points[places[unknown]]
            count[places[unknown] + 1] = 1 + (spelled >= 0x80) + (spelled >= 0x800) + (spelled >= 0x10000)
            repeats = count[places + 1]
            ids, unknown = np.repeat(ids, repeats), np.repeat(unknown, repeats)
            ids[unknown] = self._bytes[np.frombuffer(spelled.tobytes().decode("utf-32-le").encode(), np.uint8)]
        return ids, np.cumsum(count)[upto]

    def encode_all(self, texts: list[str]) -> Iterator[tuple[list[int], str]]:
        """``encode`` for each of many texts."""
        ids, upto = self.ids_of(texts)
        ids, digits = ids.tolist(), self._digits.__getitem__
        for first, end in zip([0, *upto.tolist()], upto.tolist()):
            own = ids[first:end]
            yield own, ",".join(map(digits, own))

    def encode(self, text: str) -> tuple[list[int], str]:
        """Ids of a text, as numbers and in decimal joined by commas; no begin or end ids."""
        return next(self.encode_all([text]))

    def byte_sizes(self) -> np.ndarray:
        """By id, the bytes of text that a piece stands for."""
        lib = self._library
        text = lambda i: lib.id_to_piece(i).replace(SPACE, " ").encode()
        return np.array([1 if lib.is_byte(i) else len(text(i)) for i in range(lib.get_piece_size())])

    def decode(self, ids: list[int]) -> str:
        return self._library.decode(ids) if ids else ""


def portions(texts: pa.Array, size: int = PORTION) -> Iterator[tuple[int, list[str]]]:
    """The texts of a column in portions of about ``size`` characters, each with the row that it starts at.

    Null texts are empty. A longer text is the last of its portion.
    """
    first, held, portion = 0, 0, []
    for row, text in enumerate(texts, 1):
        text = text.as_py() or ""
        portion.append(text)
        held += len(text)
        if held >= size or row == len(texts):
            yield first, portion
            first, held, portion = row, 0, []


_encoders: dict[bytes, PieceEncoder] = {}


def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, made once in each worker process."""
    key = hashlib.sha256(model).digest()
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def read_model(path: str | None = None) -> bytes:
    """A model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_texts(
    documents: DataFrame, model: bytes, text: str = "text", keep_ids: bool = False
) -> DataFrame:
    """Each row with its text encoded and decoded again.

    Replaces ``text`` by n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256; ``keep_ids`` adds the ids themselves and the decoded text as piece_ids and
    decoded. A null text counts as empty. Other columns stay as they are; columns that already
    have one of the new names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a file of fixed size
    kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    if keep_ids:
        kinds |= {"piece_ids": pa.list_(pa.int32()), "decoded": pa.string()}
    others = [c for c in documents.columns if c != text and c not in kinds]
    schema = StructType([*(documents.schema[c] for c in others), *(StructField(c, from_arrow_type(kind)) for c, kind in kinds.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in batches:
            for first, texts in portions(batch.column(len(others))):
                made = []
                for ids, digits in own.encode_all(texts):
                    back = own.decode(ids)
                    made.append((len(ids), sha(digits), sha(back), *((np.array(ids, np.int32), back) if keep_ids else ())))
                columns = [pa.array(column, kind) for column, kind in zip(zip(*made), kinds.values())]
                kept = batch.slice(first, len(texts)).columns[: len(others)]
                yield pa.RecordBatch.from_arrays([*kept, *columns], [*others, *kinds])

    return documents.select(*others, F.col(text).alias("text")).mapInArrow(run, schema)
