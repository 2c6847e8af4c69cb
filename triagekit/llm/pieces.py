"""SentencePiece encoding and decoding, with all pieces matched through a suffix array.

The distinct words of a batch are laid end to end and their suffixes sorted.
A binary search finds every place of every piece; these matches are edges
between positions.  Relaxing them in order of position gives each prefix of a
word its last piece: the one that byte-pair merging would have left there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.memory import thrifty
from triagekit.session import ship_package

SPACE = "▁"
CACHED_WORDS = 200_000
BATCH_CHARS = 1 << 20
NEVER = np.iinfo(np.int64).max


@dataclass
class Pieces:
    """A byte-pair vocabulary; ``pieces`` are sorted by merge priority, single characters first.

    ``ids``: the model's ids; ``left`` and ``right``: the two pieces last merged
    into each; ``rank``: its priority, -1 for a character; ``pairs`` and
    ``joined``: sorted keys of mergeable pairs and what they give.
    """

    pieces: list[str]
    ids: np.ndarray
    left: np.ndarray
    right: np.ndarray
    rank: np.ndarray
    pairs: np.ndarray
    joined: np.ndarray
    byte_ids: list[int]
    unknown: int
    run_ids: dict[int, int]
    decoded: list[bytes]


def merge(symbols: list[int], joins: dict[tuple[int, int], int]) -> list[list[int]]:
    """Byte-pair merging, best pair first, then leftmost: every state on the way."""
    states = [symbols]
    while True:
        found = [(j, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (j := joins.get(pair)) is not None]
        if not found:
            return states
        j, i = min(found)
        symbols = [*symbols[:i], j, *symbols[i + 2:]]
        states.append(symbols)


def load_pieces(model_file: str) -> Pieces:
    """Read the vocabulary of a byte-pair SentencePiece model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    text = [model.id_to_piece(i) for i in range(n)]
    plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    runs = {len(text[i]): i for i in plain if set(text[i]) == {SPACE}}
    normal = sorted((i for i in plain if text[i] not in {SPACE * k for k in runs if k > 1}), key=lambda i: (len(text[i]) > 1, -model.get_score(i), i))
    pieces = [text[i] for i in normal]
    at = {piece: k for k, piece in enumerate(pieces)}
    if {c for piece in pieces for c in piece} - at.keys():
        raise ValueError("the model lacks pieces for single characters")
    joins = {(at[p[:k]], at[p[k:]]): at[p] for p in pieces for k in range(1, len(p)) if p[:k] in at and p[k:] in at}
    left, right = np.full(len(pieces), -1), np.full(len(pieces), -1)
    for k, piece in enumerate(pieces):
        if len(piece) > 1:
            states = merge([at[c] for c in piece], joins)
            if len(states[-1]) == 1:
                left[k], right[k] = states[-2]
    singles = np.array([len(piece) == 1 for piece in pieces])
    keys = np.array([a * len(pieces) + b for a, b in joins], dtype=np.int64)
    order = np.argsort(keys)
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    decoded = [b"" if model.is_control(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(text)]
    for b, i in enumerate(byte_ids):
        decoded[i] = bytes([b])
    decoded[model.unk_id()] = " ⁇ ".encode()
    return Pieces(pieces, np.array(normal), left, right, np.where(singles, -1, np.arange(len(pieces))), keys[order],
                  np.array([*joins.values()])[order], byte_ids, model.unk_id(), runs, decoded)


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` codes that follow; each round doubles the length compared."""
    rank, reach = np.unique(codes, return_inverse=True)[1].astype(np.int64), 1
    while reach < depth:
        ahead = np.zeros_like(rank)
        ahead[:-reach] = rank[reach:] + 1
        rank = np.unique(rank * (rank.max() + 2) + ahead, return_inverse=True)[1]
        reach *= 2
    return np.argsort(rank, kind="stable")


class Encoder:
    """Encodes texts with a vocabulary; keeps the ids of recent words."""

    def __init__(self, vocabulary: Pieces):
        self.v = v = vocabulary
        self.depth = max(map(len, v.pieces))
        self.length = np.array([len(p) for p in v.pieces])
        self.reachable = (self.rank_of_singles() | (v.left >= 0))
        self.codes = np.zeros((len(v.pieces), self.depth), dtype=np.uint32)
        for row, piece in zip(self.codes, v.pieces):
            row[:len(piece)] = np.frombuffer(piece.encode("utf-32-le"), dtype=np.uint32)
        alphabet = np.unique(self.codes[self.codes > 0])
        self.letter = np.zeros(0x110000, dtype=np.uint16)
        self.letter[alphabet] = np.arange(1, len(alphabet) + 1)
        self.spelled = self.letter[self.codes]
        self.follows = np.zeros((len(alphabet) + 1,) * 2, dtype=bool)
        a, b = self.spelled[:, :-1], self.spelled[:, 1:]
        self.follows[a[b > 0], b[b > 0]] = True
        self.follows[self.letter[ord(SPACE)], self.letter[ord(SPACE)]] = True
        self.cache: dict[str, bytes] = {}

    def rank_of_singles(self) -> np.ndarray:
        return self.v.rank < 0

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All texts cut where no piece has the two characters side by side, and where each text begins and ends in that list."""
        spelled = pc.replace_substring(texts.fill_null(""), " ", SPACE)
        spelled = pc.if_else(pc.equal(spelled, ""), "", pc.binary_join_element_wise(SPACE, spelled, ""))
        borders = np.append(0, np.cumsum(pc.binary_length(spelled).to_numpy(), dtype=np.int64))
        raw = "".join(spelled.to_pylist())
        letters = self.letter[np.frombuffer(raw.encode("utf-32-le"), dtype=np.uint32)]
        raw = raw.encode()
        starts = np.flatnonzero((np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80)
        begins = np.zeros(len(raw) + 1, dtype=bool)
        begins[starts[1:][~self.follows[letters[:-1], letters[1:]]]] = True
        begins[borders] = True
        cuts = np.flatnonzero(begins).astype(np.int32)
        words = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(raw))
        return words, np.searchsorted(cuts, borders)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves piece ``a`` followed by piece ``b`` unmerged across their border.

        Walks back through the merges on both sides of the border, the latest
        first, and looks whether the two pieces that met there would have been
        merged before either grew.
        """
        v, out = self.v, np.ones(len(a), dtype=bool)
        rows, x, y = np.arange(len(a)), a.astype(np.int64), b.astype(np.int64)
        x_until, y_until = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(rows):
            key = x * len(v.pieces) + y
            at = np.minimum(np.searchsorted(v.pairs, key), len(v.pairs) - 1)
            joined = np.where(v.pairs[at] == key, v.joined[at], NEVER)
            crossed = (joined < x_until) & (joined <= y_until)
            out[rows[crossed]] = False
            rx, ry = v.rank[x], v.rank[y]
            going = ~crossed & ((rx >= 0) | (ry >= 0))
            undo_x = rx > ry
            x_until, y_until = np.where(undo_x, rx, x_until)[going], np.where(undo_x, y_until, ry)[going]
            x, y = np.where(undo_x, v.right[x], x)[going], np.where(undo_x, y, v.left[y])[going]
            rows = rows[going]
        return out

    def edges(self, codes: np.ndarray) -> np.ndarray:
        """All matches of all pieces as sorted keys: end, then longest first, then piece."""
        letters = self.letter[codes]
        order = suffix_array(letters, self.depth)
        padded = np.append(letters, np.zeros(self.depth - 1, dtype=np.uint16)).astype(">u2")
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, self.depth)[order].view(f"S{2 * self.depth}").ravel()
        present = np.zeros(len(self.follows), dtype=bool)
        present[letters] = True
        able = np.flatnonzero(self.reachable & (present[self.spelled] | (self.spelled == 0)).all(axis=1))
        wanted = self.spelled[able]
        bounds = []
        for beyond, side in ((0, "left"), (0xFFFF, "right")):
            keys = np.where(wanted > 0, wanted, beyond).astype(">u2").view(suffixes.dtype).ravel()
            bounds.append(np.searchsorted(suffixes, keys, side))
        del suffixes
        size = bounds[1] - bounds[0]
        # 32-bit numbers and steps in place: these arrays are the largest that encoding needs.
        piece = np.repeat(able.astype(np.int32), size)
        place = np.arange(len(piece), dtype=np.int32)
        place -= np.repeat((np.cumsum(size) - size - bounds[0]).astype(np.int32), size)
        keys = order[place]
        del place
        keys += self.length[piece]
        keys <<= 5
        keys |= (31 - self.length)[piece]
        keys <<= 20
        keys |= piece
        keys.sort()
        return keys

    def relax(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as the bytes of 32-bit numbers; words hold known characters only."""
        codes = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), dtype=np.uint32)
        sizes = np.array([len(w) for w in words])
        begins = np.cumsum(sizes + 1) - sizes - 1
        keys = self.edges(codes)
        first = np.searchsorted(keys, np.arange(len(codes) + 1) << 25)
        pieces = (keys & ((1 << 20) - 1)).astype(np.int32)
        del keys
        last = np.full(len(codes) + 1, -1)
        longest = np.argsort(-sizes, kind="stable")
        alive = np.searchsorted(-sizes[longest], -np.arange(1, sizes.max() + 1), side="right")
        for step, n in enumerate(alive.tolist(), 1):
            word = longest[:n]
            at, nth = begins[word] + step, first[begins[word] + step]
            start = begins[word]
            while len(at):
                piece = pieces[nth]
                before = at - self.length[piece]
                fits = before == start
                inner = np.flatnonzero(~fits)
                fits[inner] = self.apart(last[before[inner]], piece[inner])
                last[at[fits]] = piece[fits]
                at, nth, start = at[~fits], nth[~fits] + 1, start[~fits]
        at, rows, found = begins + sizes, np.arange(len(words)), []
        while len(rows):
            piece = last[at]
            found.append((rows, at, piece))
            at = at - self.length[piece]
            going = at > begins[rows]
            at, rows = at[going], rows[going]
        rows, at, piece = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(at)
        flat = self.v.ids[piece[order]].astype(np.int32).tobytes()
        cuts = [0, *(4 * np.cumsum(np.bincount(rows, minlength=len(words)))).tolist()]
        return [flat[a:b] for a, b in zip(cuts, cuts[1:])]

    def spaces(self, n: int) -> list[int]:
        """Ids of a run of spaces: such pieces merge last, and from the left."""
        stack: list[int] = []
        for _ in range(n):
            stack.append(1)
            while len(stack) > 1 and stack[-1] + stack[-2] in self.v.run_ids:
                stack[-2:] = [stack[-1] + stack[-2]]
        return [self.v.run_ids[k] for k in stack]

    def learn(self, words: set[str]) -> None:
        """Add the ids of new words to the cache."""
        plain, spaced = [], []
        for word in words:
            if not self.letter[ord(word[0])]:
                self.cache[word] = np.array([self.v.byte_ids[b] for b in word.encode("utf-8", "replace")], dtype=np.int32).tobytes()
            elif word.startswith(SPACE * 2) or word == SPACE:
                spaced.append(word)
            else:
                plain.append(word)
        cores = [core and SPACE + core for core in (word.lstrip(SPACE) for word in spaced)]
        distinct = sorted({*plain, *cores} - {""})
        encoded = dict(zip(distinct, self.relax(distinct))) if distinct else {}
        self.cache.update(zip(plain, map(encoded.__getitem__, plain)))
        space = self.v.run_ids[1]
        for word, core in zip(spaced, cores):
            ids = np.frombuffer(encoded.get(core, b""), dtype=np.int32).tolist()
            alone = bool(ids) and ids[0] == space
            run = len(word) - len(core) + alone
            self.cache[word] = np.array(self.spaces(run) + ids[alone:], dtype=np.int32).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists with the ids of each text; null for null."""
        words, borders = self.words(texts)
        words = words.dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        self.learn(set(distinct) - self.cache.keys())
        coded = pa.array(map(self.cache.__getitem__, distinct), pa.binary(), size=len(distinct)).take(words.indices)
        ends = np.append(0, np.cumsum(pc.binary_length(coded).to_numpy(), dtype=np.int64)) // 4
        ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, coded.buffers()[2]])
        return pa.ListArray.from_arrays(pa.array(ends[borders].astype(np.int32)), ids, mask=texts.is_null())


def decode(lists: pa.Array, decoded: pa.Array) -> pa.Array:
    """The bytes of each list of ids; the space that encoding puts in front is taken off.  Null gives an empty text."""
    spelled = decoded.take(lists.flatten())
    ends = np.append(0, np.cumsum(pc.binary_length(spelled).fill_null(0).to_numpy(), dtype=np.int64))
    borders = np.append(0, np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(), dtype=np.int64))
    whole = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends[borders].astype(np.int32)), spelled.buffers()[2]])
    return pc.if_else(pc.starts_with(whole, " "), pc.binary_replace_slice(whole, 0, 1, b""), whole)


def encode_column(spark: SparkSession, vocabulary: Pieces, text: Column) -> Column:
    """``ids`` of each text, as the model's own merging gives them, and whether decoding them gives the text back (``exact``).

    Null gives null ids, an empty text no ids; both count as exact.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("ids array<int>, exact boolean")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        decoded = pa.array(shared.value.decoded, pa.binary())
        for batch in thrifty(batches):
            yield from encode_batch(encoder, decoded, batch)

    return run(text)


def encode_batch(encoder: Encoder, decoded: pa.Array, batch: pa.Array) -> Iterator[pa.Array]:
    """Ids and exactness of a batch in parts of some ``BATCH_CHARS``, each handed on before the next is made."""
    part_of = np.cumsum(pc.binary_length(batch).fill_null(0).to_numpy(), dtype=np.int64) // BATCH_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(part_of)) + 1).tolist(), len(batch)]
    for a, b in zip(cuts, cuts[1:]):
        yield encode_part(encoder, decoded, batch.slice(a, b - a))


def encode_part(encoder: Encoder, decoded: pa.Array, part: pa.Array) -> pa.Array:
    """Ids and exactness of some texts, as structs."""
    ids = encoder.encode(part)
    exact = pc.equal(decode(ids, decoded), part.fill_null("").cast(pa.binary()))
    return pa.StructArray.from_arrays([ids, exact], names=["ids", "exact"])


def decode_column(spark: SparkSession, vocabulary: Pieces, ids: Column) -> Column:
    """The text of each list of ids; null gives null.  A text that holds U+2581 comes back with a space there."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary.decoded)

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoded = pa.array(shared.value, pa.binary())
        for lists in batches:
            texts = [raw.decode("utf-8", "replace") for raw in decode(lists, decoded).to_pylist()]
            yield pc.if_else(lists.is_null(), None, pa.array(texts, pa.string()))

    return run(ids)
