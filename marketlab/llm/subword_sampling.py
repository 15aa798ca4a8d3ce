"""Several different segmentations per text, sampled without replacement (Gumbel top-k).

All segmentations of a text are paths through a lattice of vocabulary pieces; a path's
probability is that of its pieces to the power ``smoothing``, normalised.  Adding Gumbel
noise to log probabilities and taking the ``k`` largest samples ``k`` different paths in
turn.  An A-star search finds them without listing paths: the exact sum over all ways to
finish is the estimate, the noise of a subtree's maximum is drawn top down, and a subtree
is opened only when its maximum is next.

No piece crosses from a word into the space after it, so a text's lattice is a chain of
word lattices.  Those of a slice of texts are built together, each different word once, and
the paths of all its texts grow together, a piece of every word at a time.  The deeper a
subtree leaves a path, the less likely it is; the search for further subtrees ends where
even the largest possible noise can't lift one among those still asked for.

``inclusion`` is the log probability that a path is above the noise of the first one left
out, which unbiased estimates divide by.  The noise is seeded by the row's key, so a row
gives the same samples wherever and however often it is processed.

Defined results for odd input: null and empty texts have one segmentation without pieces; a
text with fewer than ``k`` segmentations returns them all, with inclusion 0; rows that
repeat key and text repeat their samples; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.llm.text_arrays import mix
from marketlab.llm.unigram import SPACE, Unigram, default_file, load
from marketlab.sources.tables import read_table

SAMPLES = "array<struct<ids:array<int>,log_probability:double,inclusion:double>>"
#: Texts are taken together up to this many bytes; a longer text is taken alone.
SLICE_BYTES = 1 << 20
#: Uniform draws stay 2**-53 below 1, so no exponential noise lifts a maximum by more than this.
MOST_LIFT = 54 * math.log(2)
#: Pieces of a path whose side branches are looked at together.
STRETCH = 192
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(state: np.ndarray) -> np.ndarray:
    """Draws between 0 and 1, both excluded, one for each 64-bit state."""
    return ((mix(state) >> np.uint64(12)).astype("f8") + 0.5) * 2.0 ** -52


class Vocabulary:
    """The pieces as a tree of characters, which finds all of them in a text at once."""

    def __init__(self, model: Unigram):
        self.length, self.score = np.zeros(len(model.pieces), "i8"), np.zeros(len(model.pieces))
        self.covered = np.zeros(0x110000, bool)
        self.covered[[ord(c) for c in model.single]] = True
        node: dict[tuple[int, int], int] = {}
        ends = {}
        for i, value in model.scores.items():
            self.length[i], self.score[i], at = len(model.pieces[i]), value, 0
            for c in model.pieces[i]:
                at = node.setdefault((at, ord(c)), len(node) + 1)
            ends[at] = i
        self.piece = np.array([ends.get(n, -1) for n in range(len(node) + 1)])
        self.root = np.zeros(0x110000, "i8")
        self.root[[c for at, c in node if not at]] = [n for (at, _), n in node.items() if not at]
        # A step from a node by a character stands at its hash, or in the next free place.
        bits = max(len(node).bit_length() + 2, 4)
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.steps, self.target = np.full((2, 1 << bits), -1, "i8")
        steps = np.array([at << 21 | c for at, c in node], "i8")
        place, left = self._hash(steps), np.arange(len(steps))
        while len(left):
            free = left[self.steps[place[left]] < 0]
            self.steps[place[free]] = steps[free]
            left = left[self.steps[place[left]] != steps[left]]
            place[left] = (place[left] + 1) & self.mask
        self.target[place] = np.arange(1, len(steps) + 1)

    def _hash(self, steps: np.ndarray) -> np.ndarray:
        return (steps.view("u8") * _STEP >> self.shift).view("i8")

    def _step(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``steps`` exist, and the nodes they lead to."""
        place = self._hash(steps)
        found = self.steps[place]
        others = np.flatnonzero((found != steps) & (found >= 0))
        while len(others):
            place[others] = (place[others] + 1) & self.mask
            found[others] = self.steps[place[others]]
            others = others[(found[others] != steps[others]) & (found[others] >= 0)]
        known = np.flatnonzero(found == steps)
        return known, self.target[place[known]]

    def find(self, points: np.ndarray, onward: np.ndarray, following: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """All pieces by length: for each its last character, its id, and what ``onward`` holds for its first character.

        ``following`` is the place of the character after each one, or -1.
        """
        node, points = self.root[points], points.astype("i8")
        at = np.flatnonzero(node)
        node, onward = node[at], onward[at]
        while len(at):
            piece = self.piece[node]
            hit = np.flatnonzero(piece >= 0)
            yield at[hit], piece[hit], onward[hit]
            at = following[at]
            more = np.flatnonzero(at >= 0)
            at, onward = at[more], onward[more]
            known, node = self._step(node[more] << 21 | points[at])
            at, onward = at[known], onward[known]


@lru_cache(maxsize=4)
def _vocabulary(model: Unigram) -> Vocabulary:
    return Vocabulary(model)


class Lattices:
    """The pieces (arcs) of many words.  A word is cut from its end, so arcs are grouped by last character.

    Characters are laid out by their depth in a word: first those that begin one, longest
    word first, then all second ones.  ``share`` is the log probability of an arc among those
    with the same end; ``onward`` is the character that the rest of the word ends with, or -1.
    """

    def __init__(self, words: pa.LargeStringArray, model: Unigram, smoothing: float):
        vocabulary = _vocabulary(model)
        _, offsets, data = words.buffers()
        text = str(data[:np.frombuffer(offsets, "i8")[len(words)]], "utf-8") if len(words) else ""
        points = np.frombuffer(text.replace(" ", SPACE).encode("utf-32-le"), "u4")
        sizes = pc.utf8_length(words).to_numpy().astype("i8")
        by_size = np.argsort(-sizes, kind="stable")
        width = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]  # how many words reach each depth
        level = np.concatenate([[0], np.cumsum(width)])
        rank = np.arange(len(points)) - np.repeat(level[:-1], width)
        points = points[(np.cumsum(sizes) - sizes)[by_size][rank] + np.repeat(np.arange(len(width)), width)]
        self.last = np.empty(len(sizes), "i8")
        self.last[by_size] = level[sizes[by_size] - 1] + np.arange(len(sizes))
        before = np.arange(len(points)) - np.repeat(np.concatenate([width[:1], width[:-1]]), width)
        following = np.arange(len(points)) + np.repeat(width, width)
        following[self.last] = -1

        found = list(vocabulary.find(points, np.maximum(before, -1), following))
        unknown = np.flatnonzero(~vocabulary.covered[points])
        others, which = np.unique(points[unknown], return_inverse=True)
        length = vocabulary.length
        n = np.zeros(len(points), "i8")
        for end, *_ in [*found, (unknown,)]:
            n[end] += 1  # pieces of one length all end at different characters
        self.arcs = np.concatenate([[0], np.cumsum(n)])
        self.end = np.repeat(np.arange(len(points)), n)
        self.code, self.onward, self.share = np.empty(len(self.end), "i4"), np.empty(len(self.end), "i8"), np.empty(len(self.end))
        free = self.arcs[:-1].copy()
        score = vocabulary.score * smoothing
        for end, piece, onward in found:
            place = free[end]
            free[end] = place + 1
            self.code[place], self.onward[place], self.share[place] = piece, onward, score[piece]
        place = free[unknown]
        self.code[place], self.onward[place] = len(length) + which, np.maximum(before[unknown], -1)
        self.share[place] = model.unknown_score * smoothing
        self.opens = self.onward < 0  # whether an arc is the first piece of its word
        self.longest = self.arcs[1:] - 1

        # Sums over all ways to cut what is left of a word, from its first character on.
        total = np.zeros(len(points) + 1)  # the last one is for nothing left
        for lo, hi in pairwise(level.tolist()):
            heads = self.arcs[lo:hi + 1]
            ways = self.share[heads[0]:heads[-1]]
            ways += total[self.onward[heads[0]:heads[-1]]]
            total[lo:hi] = np.logaddexp.reduceat(ways, heads[:-1] - heads[0])
        self.share -= total[self.end]
        # Where each arc's part of all 63-bit draws begins.  Whole numbers add up the same whatever stands before them.
        part = (np.exp(self.share) * 2.0 ** 63).astype("u8")
        self.begin = np.cumsum(part) - part
        self.begin -= self.begin[self.arcs[:-1]][self.end]

        # Codes from here on are characters without a piece: their bytes have ids.
        self.pieces = len(length)
        spelled = [[model.byte_ids[b] for b in chr(c).encode("utf-8", "replace")] if model.byte_ids else [model.unknown_id] for c in others]
        self.n_ids = np.fromiter(map(len, spelled), "i8", len(spelled))
        self.first_id = np.cumsum(self.n_ids) - self.n_ids
        self.ids = np.fromiter(chain.from_iterable(spelled), "i4")

    def walk(self, at: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut each word from character ``at`` (-1: nothing left) to its start at random: arcs, and where each word's begin."""
        size, steps = np.zeros(len(at), "i8"), []
        alive = np.flatnonzero(at >= 0)
        at, state = at[alive], state[alive]
        while len(alive):
            # Longer pieces are likelier, so the search for a draw's arc starts from the longest.
            arc, draw = self.longest[at], mix(state) >> np.uint64(1)
            beyond = np.flatnonzero(draw < self.begin[arc])
            while len(beyond):
                arc[beyond] -= 1
                beyond = beyond[draw[beyond] < self.begin[arc[beyond]]]
            steps.append((alive, arc))
            size[alive] += 1
            at = self.onward[arc]
            more = at >= 0
            alive, at, state = alive[more], at[more], state[more] + _STEP
        first = np.concatenate([[0], np.cumsum(size)])
        arcs = np.empty(first[-1], "i8")
        for n, (words, arc) in enumerate(steps):
            arcs[first[words] + n] = arc
        return arcs, first

    def spell(self, arcs: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids in reading order of paths laid end to end, and the number of ids of each path."""
        ends = np.flatnonzero(self.opens[arcs])  # a word's first piece is its last arc
        begins = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
        code = self.code[arcs[np.repeat(begins + ends, ends - begins + 1) - np.arange(len(arcs))]]
        others = np.flatnonzero(code >= self.pieces)
        which = code[others] - self.pieces
        n, at = self.n_ids[which], self.first_id[which]
        n_ids = np.ones(len(code), "i8")
        n_ids[others] = n
        before = np.concatenate([[0], np.cumsum(n_ids)])
        ids, place = np.empty(before[-1], "i4"), before[others]
        ids[before[:-1]] = code
        while len(n):
            ids[place] = self.ids[at]
            more = n > 1
            n, at, place = n[more] - 1, at[more] + 1, place[more] + 1
        return ids, np.diff(before[np.concatenate([[0], np.cumsum(sizes)])])


class Search:
    """The open subtrees of one text, best first, and the paths found in it."""

    def __init__(self, seed: np.uint64, draw: float, k: int):
        self.seed, self.drawn, self.k = seed, 1, k
        self.paths: list[np.ndarray] = []
        self.chances: list[float] = []
        # Minus the largest noisy value in a subtree, a number for ties, its log probability,
        # the path that it leaves, after how many arcs, and its own first arc.
        self.open = [(math.log(-math.log(draw)), (), 0.0, -1, 0, -1)]

    def wanted(self) -> int:
        """How many subtrees can still be asked for, the best one left out included."""
        return self.k + 1 - len(self.paths)

    def settled(self, chance: float) -> bool:
        """Whether no subtree of log probability ``chance`` or less can be among the wanted ones."""
        return len(self.open) >= self.wanted() and -self.open[-1][0] > chance + MOST_LIFT

    def inclusion(self) -> list[float]:
        """The log inclusion probability of each path, given the best subtree left out."""
        limit = -self.open[0][0] if self.open else -math.inf
        over = [math.exp(min(c - limit, 700.0)) for c in self.chances]
        return [math.log(-math.expm1(-o)) if o > 0 else c - limit for o, c in zip(over, self.chances)]


def _open_branches(lattices: Lattices, grown: list[tuple[Search, np.ndarray, int, float, float]]) -> None:
    """Open the subtrees that leave new paths: for each its search, new arcs, arcs before them, minus its value, log probability."""
    start = 0
    while grown := [g for g in grown if start < len(g[1]) and not g[0].settled(g[4])]:
        parts = [rest[start:start + STRETCH] for _, rest, *_ in grown]
        arcs, starts = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        # A row for each path: its log probability before each arc, and after the last.
        filled = np.arange(np.diff(starts).max()) < np.diff(starts)[:, None]
        sums = np.zeros((len(parts), filled.shape[1] + 1))
        sums[:, 0] = [g[4] for g in grown]
        sums[:, 1:][filled] = lattices.share[arcs]
        sums = np.cumsum(sums, axis=1)
        before = sums[:, :-1][filled]
        # All arcs beside the chosen ones: they have the same end.
        end = lattices.end[arcs]
        head = lattices.arcs[end]
        n = lattices.arcs[end + 1] - head
        place = np.repeat(np.arange(len(arcs)), n)
        beside = np.arange(len(place)) + (head - np.cumsum(n) + n)[place]
        other = np.flatnonzero(beside != arcs[place])
        place, beside = place[other], beside[other]
        mass = before[place] + lattices.share[beside]
        bounds = np.searchsorted(place, starts)
        sizes = np.diff(bounds)
        # Their maxima lie below the path's own value.
        row = np.repeat(np.arange(len(grown)), sizes)
        drawn = np.arange(len(mass)) + (np.array([g[0].drawn for g in grown]) - bounds[:-1])[row]
        noise = -np.log(_uniform(mix(np.array([g[0].seed for g in grown])[row] + drawn.astype("u8") * _STEP)))
        value = np.log(np.exp(np.minimum(mass + np.array([g[3] for g in grown])[row], 700.0)) + noise) - mass
        if len(value):
            # Every search has as many paths by now, so all want as many subtrees.
            wanted = grown[0][0].wanted()
            filled = np.arange(sizes.max()) < sizes[:, None]
            table = np.full(filled.shape, np.inf)
            table[filled] = value
            best = np.argpartition(table, wanted - 1, axis=1)[:, :wanted] if table.shape[1] > wanted else np.broadcast_to(np.arange(table.shape[1]), table.shape)
            which = np.minimum(best + bounds[:-1, None], len(value) - 1)
            leaves = place[which] + (np.array([g[2] for g in grown]) + start - starts[:-1])[:, None]
            chosen = zip(*(x.tolist() for x in (np.take_along_axis(table, best, 1), mass[which], leaves, beside[which])))
            for (search, *_), n_beside, branches in zip(grown, sizes.tolist(), chosen):
                search.drawn += n_beside
                path = len(search.paths) - 1
                search.open = sorted(search.open + [(v, (path, at, arc), m, path, at, arc) for v, m, at, arc in zip(*branches) if v < math.inf])[:wanted]
        grown = [(*g[:4], x) for g, x in zip(grown, sums[:, -1].tolist())]
        start += STRETCH


def _seeds(keys: list) -> np.ndarray:
    """The seed of each row's noise."""
    return np.frombuffer(b"".join(hashlib.blake2b(str(key).encode(), digest_size=8).digest() for key in keys), "<u8")


def _words(texts: list[str | None]) -> tuple[np.ndarray, pa.LargeStringArray, np.ndarray]:
    """The words of all texts in turn, as places in an array of the different ones, and each text's number of words.

    A text starts with a space more; a word is a run of spaces and what follows up to the next one.
    """
    raw = [b" " + text.encode() if text else b"" for text in texts]
    bounds = np.cumsum([0, *map(len, raw)])
    data = b"".join(raw)
    space = np.frombuffer(data, "u1") == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(begins)
    offsets = pa.py_buffer(np.append(starts, len(data)))
    found = pa.LargeStringArray.from_buffers(len(starts), offsets, pa.py_buffer(data)).dictionary_encode()
    return found.indices.to_numpy().astype("i8"), found.dictionary, np.diff(np.searchsorted(starts, bounds))


def sample_texts(texts: list[str | None], keys: list, k: int, model: Unigram, smoothing: float) -> tuple[np.ndarray, pa.ListArray, np.ndarray, np.ndarray]:
    """Up to ``k`` different segmentations of each text, in the order in which they were sampled.

    Returns the number of samples of each text, then, for all samples in turn, their ids, log
    probabilities and log inclusion probabilities.
    """
    word, different, sizes = _words(texts)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    nth = (np.arange(len(word)) - np.repeat(bounds[:-1], sizes)).astype("u8") * _STEP
    lattices = Lattices(different, model, smoothing)
    seeds = _seeds(keys)
    searches = [Search(seed, draw, k) for seed, draw in zip(seeds, _uniform(mix(seeds)).tolist())]
    for turn in range(1, k + 1):
        at, grown = np.full(len(word), -1), []
        for search, lo, hi in zip(searches, bounds[:-1], bounds[1:]):
            if not search.open:
                continue
            minus, _, chance, left, n_before, arc = search.open.pop(0)
            prefix = np.zeros(0, "i8")
            if left < 0:
                at[lo:hi] = lattices.last[word[lo:hi]]
            else:
                prefix = search.paths[left][:n_before + 1].copy()
                prefix[-1] = arc
                here = lo + np.count_nonzero(lattices.opens[prefix[:-1]])
                at[here] = lattices.onward[arc]
                at[here + 1:hi] = lattices.last[word[here + 1:hi]]
            grown.append((search, prefix, minus, chance, lo, hi))
        if not grown:
            break
        arcs, first = lattices.walk(at, mix(np.repeat(mix(seeds ^ np.uint64(turn)), sizes) + nth))
        shares, branches = lattices.share[arcs], []
        for search, prefix, minus, chance, lo, hi in grown:
            lo, hi = first[lo], first[hi]
            rest = arcs[lo:hi]
            search.paths.append(np.concatenate([prefix, rest]))
            search.chances.append(chance + float(shares[lo:hi].sum()))
            branches.append((search, rest, len(prefix), minus, chance))
        _open_branches(lattices, branches)
    paths = [path for s in searches for path in s.paths]
    ids, n_ids = lattices.spell(np.concatenate([np.zeros(0, "i8"), *paths]), np.fromiter(map(len, paths), "i8", len(paths)))
    return (np.fromiter((len(s.paths) for s in searches), "i8", len(searches)),
            pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_ids)]).astype("i4")), pa.array(ids)),
            np.array([c for s in searches for c in s.chances]), np.array([i for s in searches for i in s.inclusion()]))


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and number of rows of slices of about ``SLICE_BYTES``."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype("i8")) // SLICE_BYTES
    cuts = np.flatnonzero(np.diff(size, prepend=-1, append=-1)) if len(size) else [0]
    return ((int(a), int(b - a)) for a, b in pairwise(cuts))


def sampled_segmentations(text: Column, key: Column, model_file: str, k: int = 4, smoothing: float = 0.5) -> Column:
    """An array of up to ``k`` segmentations, in the order in which they were sampled."""
    kind = pa.list_(pa.struct([("ids", pa.list_(pa.int32())), ("log_probability", pa.float64()), ("inclusion", pa.float64())]))

    @F.arrow_udf(SAMPLES)
    def sample(texts: pa.Array, keys: pa.Array) -> pa.Array:
        parts = []
        for start, n in _slices(texts):
            counts, ids, chance, inclusion = sample_texts(texts.slice(start, n).to_pylist(), keys.slice(start, n).to_pylist(), k, load(model_file), smoothing)
            samples = pa.StructArray.from_arrays([ids, pa.array(chance), pa.array(inclusion)], fields=list(kind.value_type))
            parts.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype("i4")), samples))
        return pa.concat_arrays(parts).cast(kind) if parts else pa.array([], kind)
    return sample(text, key)


@lru_cache(maxsize=4)
def _spellings(model: Unigram) -> pa.Array:
    """The bytes that each id stands for."""
    raw = {i: bytes([b]) for b, i in enumerate(model.byte_ids or [])}
    return pa.array([raw.get(i, model.pieces[i].replace(SPACE, " ").encode()) for i in range(len(model.pieces))], pa.binary())


def decode_lists(ids: pa.ListArray, model: Unigram) -> pa.Array:
    """The text of each list of ids; null for null."""
    if not ids.null_count:
        try:
            pieces = pa.ListArray.from_arrays(ids.offsets, _spellings(model).take(ids.values))
            return pc.utf8_slice_codeunits(pc.binary_join(pieces, b"").cast(pa.string()), 1)
        except pa.ArrowInvalid:  # some bytes are no text; they need replacing one by one
            pass
    return pa.array([model.decode(i.as_py()) if i.is_valid else None for i in ids], pa.string())


def decoded(ids: Column, model_file: str) -> Column:
    """The text of each segmentation."""
    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return decode_lists(column, load(model_file))
    return decode(ids)


def _encode_and_decode(model_file: str, k: int, smoothing: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(model_file)
        for batch in batches:
            for rows in (batch.slice(*s) for s in _slices(batch.column(1))):
                keys = rows.column(0)
                counts, ids, chance, inclusion = sample_texts(rows.column(1).to_pylist(), keys.to_pylist(), k, model, smoothing)
                nth = np.arange(1, len(ids) + 1) - np.repeat(np.cumsum(counts) - counts, counts)
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(np.repeat(np.arange(len(keys)), counts))), pa.array(nth.astype("i4")), ids, pa.array(chance),
                     pa.array(inclusion), decode_lists(ids, model)],
                    ["doc_id", "sample", "ids", "log_probability", "inclusion", "decoded"])
    return run


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four sampled segmentations of every whole text in ``documents``, each with the text it decodes to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(_encode_and_decode(default_file(), 4, 0.5),
                           f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, sample int, ids array<int>, "
                           "log_probability double, inclusion double, decoded string")
