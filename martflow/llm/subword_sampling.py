"""Samples distinct segmentations of whole texts into subword pieces, and reads them back.

Every way to cut a text into pieces is a path through a lattice and has a probability.
Adding Gumbel noise to the log probabilities and taking the k highest draws k different
paths without replacement. The search never lists the paths: the highest noisy value of a
whole bundle of paths has a known law, so a best-first search opens only the bundles that
hold the next sample. Training on several cuts of a text makes a model robust to them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.corpus import documents, map_columns, text_of, tokenizer_file

VOCABULARY = "piece_bpe_32k.model"
#: Stands for a blank in pieces. Where a text has this character itself, it is spelled in bytes.
BLANK = "▁"
#: Takes the place of a text's own BLANK in a lattice. No piece has it, nor any valid text.
OWN_BLANK = "\ud800"
#: Lattice nodes remembered in one Python process, about 200 MB.
REMEMBERED = 1_500_000
#: Characters of text whose new words are looked up together.
TOGETHER = 1_000_000
#: More than any character's code.
CHARACTERS = 1 << 21
#: Bits of a place in the table of steps, which stays nearly empty for the usual vocabularies.
PLACE = 19
SCHEMA = "doc_id long, sample int, log_probability double, inclusion double, pieces array<int>"

_OPEN: dict[int, Lattice] = {}


class Vocabulary:
    """Pieces with their log probabilities, and single bytes for all other characters.

    Merged pieces are listed by falling frequency, so their probabilities follow Zipf's law.
    """

    def __init__(self, model: bytes):
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = loaded.get_piece_size()
        self.pieces = [loaded.id_to_piece(i) for i in range(size)]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if loaded.is_byte(i)}
        plain = [i for i in range(size) if not (loaded.is_byte(i) or loaded.is_control(i) or loaded.is_unknown(i))]
        law = sum(1 / (rank + 2) for rank in range(len(plain)))
        self.rare = -math.log((len(plain) + 2) * law)
        known = {self.pieces[i]: (i, -math.log((rank + 2) * law)) for rank, i in enumerate(plain)}
        # The pieces as a tree: shorter beginnings first, so that the steps to them are in order.
        begun = sorted({piece[:size] for piece in known for size in range(1, len(piece) + 1)}, key=lambda b: (len(b), b))
        number = {"": 0} | {beginning: i + 1 for i, beginning in enumerate(begun)}
        self.steps = np.array([number[b[:-1]] * CHARACTERS + ord(b[-1]) for b in begun] + [2**63 - 1])
        self.ids, self.logs = np.array([known.get(b, (-1, 0.0)) for b in begun]).T
        self.ids = self.ids.astype("i4")
        self.single = np.array([self.bytes.get(b, -b) for b in range(128)], "i4")
        # A table by hash: a step is at its place, or at the next one that was free.
        bits = max(PLACE, len(begun).bit_length() + 1)
        self.shift, self.places = np.uint64(64 - bits), np.full((1 << bits) + len(begun) + 1, len(begun), "i4")
        taken = set()
        for i, place in enumerate(self._places(self.steps[:-1]).tolist()):
            while place in taken:
                place += 1
            taken.add(place)
            self.places[place] = i

    def _places(self, steps: np.ndarray) -> np.ndarray:
        return ((steps.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def find(self, steps: np.ndarray) -> np.ndarray:
        """The index of each of ``steps`` in the sorted steps, or that of the last one if it isn't there."""
        place, none = self._places(steps), len(self.steps) - 1
        found = self.places[place]
        other = np.flatnonzero((self.steps[found] != steps) & (found != none))
        while len(other):
            place[other] += 1
            found[other] = self.places[place[other]]
            other = other[(self.steps[found[other]] != steps[other]) & (found[other] != none)]
        return found

    def edges(self, chars: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces in ``chars``: where each begins, its size, log probability and id.

        ``left`` says how many characters each word still has from there on. A character that is
        no piece is spelled in bytes; if it has several, its negative code stands for the id.
        """
        at, node, alone, found = np.arange(len(chars)), 0, np.ones(len(chars), bool), []
        size = 0
        while len(at):
            step = node * CHARACTERS + chars[at + size]
            to = self.find(step)
            known = np.flatnonzero(to < len(self.steps) - 1)
            at, to, size = at[known], to[known].astype(np.int64), size + 1
            whole = np.flatnonzero(self.ids[to] >= 0)
            found.append((at[whole], np.full(len(whole), size), self.logs[to[whole]], self.ids[to[whole]]))
            if size == 1:
                alone[at[whole]] = False
            longer = np.flatnonzero(left[at] > size)
            at, node = at[longer], to[longer] + 1
        at = np.flatnonzero(alone)
        char = np.where(chars[at] == ord(OWN_BLANK), ord(BLANK), chars[at])
        size = 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF)
        found.append((at, np.ones(len(at), int), self.rare * size, np.where(size == 1, self.single[np.minimum(char, 127)], -char)))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def decode(self, ids: list[int]) -> str:
        """The text whose pieces these are."""
        byte = {i: bytes([b]) for b, i in self.bytes.items()}
        data = b"".join(byte.get(i) or self.pieces[i].replace(BLANK, " ").encode() for i in ids)
        return data.decode("utf-8", "replace")[1:]


def _with(column: np.ndarray, used: int, values: np.ndarray) -> np.ndarray:
    """``column`` with ``values`` after its first ``used`` entries, twice as long if it was full."""
    size = used + len(values)
    if size > len(column):
        column = np.concatenate([column[:used], np.zeros(max(size, 2 * used) - used, column.dtype)])
    column[used:size] = values
    return column


class Lattice(dict):
    """Maps a word to its first node. A node is what is left of a word; node 0 is its end.

    The edges of a node lie side by side, likely ones first. ``ends`` holds the probability
    that a path takes an edge or one before it; a random number then finds an edge.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.ends, self.log = np.ones(1 << 16, "f4"), np.zeros(1 << 16, "f4")
        self.next, self.piece = np.zeros(1 << 16, "i4"), np.zeros(1 << 16, "i4")
        self.starts = np.zeros(1 << 16, np.int64)
        self.starts[1] = 1
        self.reset()

    def reset(self) -> None:
        """Forget all words. The columns keep their room for the next ones."""
        self.clear()
        self.size, self.used = 1, 1

    def learn(self, words: Iterable[str]) -> None:
        """Find the nodes and edges of all words that are new, side by side."""
        if new := list(dict.fromkeys([word for word in words if word not in self])):
            self._add_words(new)

    def _add_words(self, new: list[str]) -> None:
        text = "".join([BLANK + word.replace(BLANK, OWN_BLANK) for word in new])
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "u4").astype(np.int64)
        sizes = np.fromiter(map(len, new), np.int64, len(new)) + 1
        stops, count = sizes.cumsum(), len(chars)
        left = np.repeat(stops, sizes) - np.arange(count)
        at, size, log, piece = self.vocabulary.edges(chars, left)

        # Sum up the paths from each node to its word's end, nodes near the end first.
        order = np.argsort(left[at] * count + at)
        at, size, log, piece = at[order], size[order], log[order], piece[order]
        to = np.where(left[at] == size, count, at + size)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        ways = np.diff(first, append=len(at))
        total = np.zeros(count + 1)
        near = np.searchsorted(left[at[first]], np.arange(1, sizes.max() + 2)).tolist()
        for a, b in zip(near, near[1:], strict=False):
            begin, end = first[a], first[b] if b < len(first) else len(at)
            weight, of = log[begin:end] + total[to[begin:end]], first[a:b] - begin
            most = np.maximum.reduceat(weight, of)
            total[at[first[a:b]]] = most + np.log(np.add.reduceat(np.exp(weight - np.repeat(most, ways[a:b])), of))

        log = log + total[to] - total[at]
        share = np.exp(log)
        order = np.argsort(at + (1 - share) / 2 + size * 2.0**-30)  # by node, likely edges first, then short ones
        at, share = at[order], share[order]
        last = np.flatnonzero(np.diff(at, append=count))
        ends = share.cumsum()
        ends -= np.repeat(np.concatenate([[0.0], ends[last[:-1]]]), np.diff(last, prepend=-1))
        ends[last] = 1.0
        following = np.where(to == count, 0, to + self.size)[order]
        self._append(last + 1, ends, log[order], following, piece[order])
        self.update(zip(new, (stops - sizes + self.size - count).tolist(), strict=True))

    def _append(self, stops: np.ndarray, *columns: np.ndarray) -> None:
        """Add nodes whose edges end at ``stops`` in ``columns``."""
        for name, values in zip(("ends", "log", "next", "piece"), columns, strict=True):
            setattr(self, name, _with(getattr(self, name), self.used, values))
        self.starts = _with(self.starts, self.size + 1, stops + self.used)
        self.size, self.used = self.size + len(stops), self.used + len(columns[0])

    def nodes(self, words: list[str]) -> np.ndarray:
        """The first node of each word. New words are learnt together; each known one is looked up once."""
        found = np.fromiter(map(self.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(found < 0)
        if len(new):
            unknown = [words[i] for i in new.tolist()]
            self._add_words(list(dict.fromkeys(unknown)))
            found[new] = np.fromiter(map(self.__getitem__, unknown), np.int64, len(new))
        return found

    def walk(self, nodes: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Random paths from each node to its word's end: the edges in order, and whose they are."""
        words, taken, whose = nodes.nonzero()[0], [], []
        if len(nodes) <= 1 << 16:
            words = words.astype(np.uint16)  # short numbers are sorted in linear time
        nodes = nodes[words]
        while len(nodes):
            edge, draw = self.starts[nodes], random.random(len(nodes))
            above = (draw >= self.ends[edge]).nonzero()[0]
            while len(above):
                edge[above] += 1
                above = above[draw[above] >= self.ends[edge[above]]]
            taken.append(edge)
            whose.append(words)
            nodes = self.next[edge]
            going = nodes > 0
            nodes, words = nodes[going], words[going]
        if not taken:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        word = np.concatenate(whose)
        order = np.argsort(word, kind="stable")
        return np.concatenate(taken)[order], word[order].astype(np.int64)

    def sample(self, text: str, count: int, random: np.random.Generator) -> list[tuple[float, float, list[int]]]:
        """Up to ``count`` different paths through ``text``, see ``sample_nodes``."""
        return self.sample_words(text.split(" "), count, random)

    def sample_words(self, words: list[str], count: int, random: np.random.Generator) -> list[tuple[float, float, list[int]]]:
        """Up to ``count`` different paths through ``words``, see ``sample_nodes``."""
        return self.sample_nodes(self.nodes(words), count, random)

    def sample_nodes(self, nodes: np.ndarray, count: int, random: np.random.Generator) -> list[tuple[float, float, list[int]]]:
        """Up to ``count`` different paths through the words at ``nodes``: log probability, chance of inclusion, pieces.

        Fewer come back if the text has fewer paths. The chance of inclusion is that of
        the path's noisy value to exceed the highest value left out.
        """
        found, bundles = [], []
        value, start, edges, word = -math.log(random.standard_exponential()), 0, *self.walk(nodes, random)
        while True:
            log = self.log[edges].astype(float)
            before = np.concatenate([[0.0], log.cumsum()])
            with np.errstate(divide="ignore"):
                others = before[start:-1] + np.log(-np.expm1(np.minimum(log[start:], 0.0)))
            others[log[start:] > -1e-12] = -np.inf  # no other way from there
            noisy = -np.logaddexp(-value, -others + np.log(random.standard_exponential(len(others))))
            bundles.append((noisy, start, edges, word, before, {}))
            found.append((float(before[-1]), edges))
            best = max(range(len(bundles)), key=lambda i: bundles[i][0].max(initial=-np.inf))
            highest = bundles[best][0].max(initial=-np.inf)
            if len(found) == count or highest == -np.inf:
                chance = [-math.expm1(-math.exp(min(log - highest, 700.0))) if highest > -np.inf else 1.0 for log, _ in found]
                return [(log, c, self._ids(edges)) for (log, edges), c in zip(found, chance, strict=True)]
            noisy, start, edges, word, before, tried = bundles[best]
            at = int(noisy.argmax())
            step, value = start + at, float(noisy[at])
            node = int(np.searchsorted(self.starts[: self.size], edges[step], "right")) - 1
            closed = tried.setdefault(step, [int(edges[step])])
            open_ = np.array([e for e in range(self.starts[node], self.starts[node + 1]) if e not in closed])
            shares = np.exp(self.log[open_] - self.log[open_].max())
            edge = int(open_[np.searchsorted(shares.cumsum(), random.random() * shares.sum(), "right").clip(max=len(open_) - 1)])
            closed.append(edge)
            left = self.log[open_[open_ != edge]]
            noisy[at] = -np.logaddexp(-value, -before[step] - np.logaddexp.reduce(left) + math.log(random.standard_exponential())) if len(left) else -np.inf
            on = int(word[step])
            more, whose = self.walk(np.concatenate([[self.next[edge]], nodes[on + 1 :]]), random)
            edges, word, start = np.concatenate([edges[:step], [edge], more]), np.concatenate([word[:step], [on], whose + on]), step + 1

    def _ids(self, edges: np.ndarray) -> list[int] | np.ndarray:
        ids = self.piece[edges]
        if ids.min(initial=0) >= 0:
            return ids
        spelled = ([i] if i >= 0 else [self.vocabulary.bytes[b] for b in chr(-i).encode("utf-8", "replace")] for i in ids.tolist())
        return [i for part in spelled for i in part]


def _parts(rows: Iterable[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
    """``rows`` in parts whose texts have about TOGETHER characters."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row[1])
        if size > TOGETHER:
            yield part
            part, size = [], 0
    if part:
        yield part


def sample_pieces(docs: DataFrame, model_path: str, count: int = 2, seed: int = 0) -> DataFrame:
    """``count`` different segmentations of each text, numbered from 1 in the order drawn.

    The draw depends on ``seed`` and ``doc_id`` alone, so a task that runs again gives the
    same samples, and repeated rows get equal ones. A missing text counts as empty; an
    empty text is one blank, with one segmentation.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def task(batches: Iterator[dict]) -> Iterator[dict]:
        key = hash(model.value)
        if key not in _OPEN:
            _OPEN.clear()
            _OPEN[key] = Lattice(Vocabulary(model.value))
        lattice = _OPEN[key]
        names = ("doc_id", "sample", "log_probability", "inclusion", "pieces")
        for batch in batches:
            for part in _parts(zip(batch["doc_id"], batch["text"], strict=True)):
                if lattice.size > REMEMBERED:
                    lattice.reset()
                split = [text.split(" ") for _, text in part]
                nodes = np.split(lattice.nodes(list(chain.from_iterable(split))), np.cumsum(list(map(len, split)))[:-1])
                rows = []
                for (doc_id, _), words in zip(part, nodes, strict=True):
                    random = np.random.Generator(np.random.SFC64([seed, (doc_id or 0) % 2**64]))
                    rows += [(doc_id, i + 1, *x) for i, x in enumerate(lattice.sample_nodes(words, count, random))]
                yield dict(zip(names, zip(*rows, strict=True), strict=True))

    return map_columns(text_of(docs, F.col("doc_id").cast("long").alias("doc_id")), SCHEMA, task)


def sample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two segmentations of every document."""
    return sample_pieces(documents(spark, data_dir), tokenizer_file(VOCABULARY))
