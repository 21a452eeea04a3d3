"""Phrases that keep together, mined from all texts of each language.

A task numbers the words it meets and counts phrases in a trie: a shallow one
over word ids, with hash containers below.  A container starts out shared by
the phrases of several first words; with too many phrases it is burst into one
per word, and that again into one per next word.  When the trie outgrows its
share of memory, its fullest subtrees leave it as sorted runs, and Spark adds
the runs of all tasks up by phrase, so a word that begins a third of all
phrases doesn't meet in one task.

Texts are read twice.  A phrase can only be frequent if its pairs are, so words
and pairs are counted first; then longer phrases are, where the pairs in them
are marked in a table of bits.  The table is at most ``BITS`` long and only ever
saves work: a pair marked by accident is counted and then found to be rare.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.llm.common import saved, ship_package

LONGEST = 4
ID_BITS = 19  # bits of a word id
KEY_BITS = 63  # bits of a key: three word ids and the end of the first one
SHARED = KEY_BITS - 3 * ID_BITS  # bits of the first id that don't choose the container
WORDS = 1 << 18  # words that a task numbers before it starts anew
STEP = 250_000  # words counted at a time
CONTAINER = 50_000  # phrases above which a container is burst
HELD = 700_000  # phrases held by a task
BITS = 1 << 28  # at most 32 MiB
MIX = (40503, 30011)  # odd factors that spread a pair's checksums over the table

PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")


class PhraseTrie:
    """Counts of phrases, each a number whose leading bits lead through the trie and whose last ``bits`` are its key in a container.

    ``levels`` says by how many more bits a container is parted when it is burst, and again when one of those is.
    """

    def __init__(self, levels: tuple[int, ...], bits: int = KEY_BITS):
        self.levels, self.bits = levels, bits
        self.heads: dict[int, Counter | PhraseTrie] = {}
        self.size = 0

    def add(self, heads: np.ndarray, keys: np.ndarray, times: np.ndarray | None = None) -> None:
        """Count phrases by their container and their key in it, each once or as many ``times`` as given."""
        order = np.argsort(heads, kind="stable")
        heads, keys = heads[order], keys[order]
        starts = np.flatnonzero(np.diff(heads, prepend=-1))
        for head, a, b in zip(heads[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(heads)]):
            node = self.heads.setdefault(head, Counter())
            self.size -= _size(node)
            if isinstance(node, PhraseTrie):
                node.add(*node.parted(keys[a:b]), None if times is None else times[order[a:b]])
            else:
                node.update(keys[a:b].tolist() if times is None else dict(zip(keys[a:b].tolist(), times[order[a:b]].tolist())))
                if len(node) > CONTAINER and self.levels:
                    deeper = PhraseTrie(self.levels[1:], self.bits - self.levels[0])
                    held, counts = _entries(node)
                    deeper.add(*deeper.parted(held), counts)
                    node = self.heads[head] = deeper
            self.size += _size(node)

    def parted(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return keys >> self.bits, keys & ((1 << self.bits) - 1)

    def spill(self, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Take out whole subtrees, the fullest first, until ``most`` phrases are left: head, sorted keys, counts."""
        for head in sorted(self.heads, key=lambda h: -_size(self.heads[h])):
            if self.size <= most:
                return
            node = self.heads.pop(head)
            self.size -= _size(node)
            keys, times = _entries(node)
            order = np.argsort(keys)
            yield head, keys[order], times[order]


def _size(node: Counter | PhraseTrie) -> int:
    return node.size if isinstance(node, PhraseTrie) else len(node)


def _entries(node: Counter | PhraseTrie) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a whole subtree."""
    if isinstance(node, PhraseTrie):
        parts = [(head, *_entries(below)) for head, below in node.heads.items()]
        return np.concatenate([keys | head << node.bits for head, keys, _ in parts]), np.concatenate([times for _, _, times in parts])
    return np.fromiter(node.keys(), np.int64, len(node)), np.fromiter(node.values(), np.int64, len(node))


class _Numbers(dict):
    """Word ids from 1 in order of first sight; 0 is what parts the pieces of a text."""

    def __init__(self) -> None:
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Language:
    """What one task counts in the texts of one language; ``frequent`` marks the pairs that longer phrases are made of."""

    def __init__(self, frequent: np.ndarray | None):
        self.frequent = frequent
        self.ids: list[int] = []
        self.start()

    def start(self) -> None:
        self.numbers, self.trie = _Numbers(), PhraseTrie((SHARED,) if self.frequent is None else (SHARED, ID_BITS))
        self.times, self.sums = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _marked(self, ids: np.ndarray) -> np.ndarray:
        """Whether each word and the next one are a frequent pair."""
        if len(self.sums) < len(self.numbers):
            new = list(self.numbers)[len(self.sums):]
            self.sums = np.r_[self.sums, np.fromiter(map(crc32, new), np.int64, len(new))]
        sums = self.sums[ids]
        at = (sums[:-1] * MIX[0] + sums[1:] * MIX[1]) & (8 * len(self.frequent) - 1)
        return (self.frequent[at >> 3] >> (at & 7) & 1 > 0) & (ids[:-1] > 0) & (ids[1:] > 0)

    def count(self, last: bool = False) -> None:
        """Count the phrases that start in the words at hand, but for the last three, which wait for what follows."""
        ids = np.array(self.ids + [0] * (LONGEST - 1) * last)
        self.ids = ids[1 - LONGEST:].tolist() if len(ids) >= LONGEST else ids.tolist()
        if len(ids) < LONGEST:
            return
        a, b, c, d = (ids[k:len(ids) - LONGEST + 1 + k] for k in range(LONGEST))
        if self.frequent is None:
            times = np.bincount(a, minlength=len(self.numbers))
            times[:len(self.times)] += self.times
            self.times = times
            pair = (a > 0) & (b > 0)
            self._add(a[pair], b[pair] << 2 * ID_BITS)
        else:
            marked = self._marked(ids)
            long = marked[:-2] & marked[1:-1]
            d = np.where(marked[2:], d, 0)
            self._add(a[long], (b << 2 * ID_BITS | c << ID_BITS | d)[long])

    def _add(self, first: np.ndarray, rest: np.ndarray) -> None:
        self.trie.add(first >> SHARED, (first & (1 << SHARED) - 1) << 3 * ID_BITS | rest)

    def runs(self, most: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Phrases and counts of the subtrees that leave the trie; those of three words are added up from the longer ones."""
        parts = [(np.full(len(keys), head), keys, times) for head, keys, times in self.trie.spill(most)]
        if not parts:
            return
        head, keys, times = map(np.concatenate, zip(*parts))
        mask = (1 << ID_BITS) - 1
        words = pa.array(self.numbers, pa.binary()).cast(pa.string())
        spelled = lambda *ids: pc.binary_join_element_wise(*(words.take(pa.array(i)) for i in ids), " ")
        first = head << SHARED | keys >> 3 * ID_BITS
        b, c, d = keys >> 2 * ID_BITS & mask, keys >> ID_BITS & mask, keys & mask
        if self.frequent is None:
            yield spelled(first, b), times
            return
        shorter = np.flatnonzero(np.r_[True, (head[1:] != head[:-1]) | (keys[1:] >> ID_BITS != keys[:-1] >> ID_BITS)])
        yield spelled(first[shorter], b[shorter], c[shorter]), np.add.reduceat(times, shorter)
        whole = d > 0
        yield spelled(first[whole], b[whole], c[whole], d[whole]), times[whole]

    def word_counts(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Every word's count, and that of all words under an empty phrase."""
        if self.frequent is None and len(self.times):
            seen = np.flatnonzero(self.times[1:]) + 1
            yield pa.array(self.numbers, pa.binary()).cast(pa.string()).take(pa.array(seen)), self.times[seen]
            yield pa.array([""]), np.array([self.times[1:].sum()])


def _words(text: str, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a whole text in blocks, with a full stop wherever a piece ends."""
    data, at = text.encode().translate(PLAIN).replace(b".", b" . "), 0
    while at < len(data):
        end = data.find(b" ", at + size)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end
    yield [b"."]


def _count(frequent: Callable[[], np.ndarray | None]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(lang: str, found: Iterator[tuple[pa.Array, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for phrases, times in found:
            for at in range(0, len(phrases), 100_000):
                part = phrases.slice(at, 100_000)
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(part)), part, pa.array(times[at:at + 100_000])], names=["lang", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, _Language] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                mine = languages.get(lang) or languages.setdefault(lang, _Language(frequent()))
                for words in _words(text.as_py() or ""):
                    mine.ids.extend(map(mine.numbers.__getitem__, words))
                    if len(mine.ids) < STEP // len(languages):
                        continue
                    mine.count()
                    if len(mine.numbers) * len(languages) > WORDS:
                        waiting = [list(mine.numbers)[k] for k in mine.ids]
                        yield from rows(lang, mine.runs(0))
                        yield from rows(lang, mine.word_counts())
                        mine.start()
                        mine.ids = list(map(mine.numbers.__getitem__, waiting))
                    elif mine.trie.size * len(languages) > HELD:
                        yield from rows(lang, mine.runs(mine.trie.size // 2))
        for lang, mine in languages.items():
            mine.count(last=True)
            yield from rows(lang, mine.runs(0))
            yield from rows(lang, mine.word_counts())

    return count


def phrase_counts(docs: DataFrame, least: int = 30, lang: str = "lang", text: str = "text") -> DataFrame:
    """``lang``, ``phrase``, ``n``: how often every phrase of one to four words stands in the texts, if ``least`` times or more.

    ASCII letters are lower-cased.  Words are parted by spaces and tabs; no
    phrase reaches over ``.,;:!?`` or the end of a line.  The empty phrase
    counts all words.  A null language is ``und``, a null text is empty.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    added = lambda runs: runs.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))
    short = saved(added(rows.mapInArrow(_count(lambda: None), "lang string, phrase string, n long")), "phrases")

    pairs = short.where("phrase LIKE '% %'")
    bits = min(BITS, max(1 << 15, 1 << (16 * pairs.count()).bit_length()))
    word = lambda k: F.crc32(F.substring_index("phrase", " ", k).cast("binary"))
    at = (word(1) * MIX[0] + word(-1) * MIX[1]).bitwiseAND(bits - 1)
    marks = pairs.select(at.alias("at")).groupBy(F.shiftright("at", 15).alias("block")).agg(F.bitmap_construct_agg(F.col("at") % (1 << 15)).alias("bits"))
    table = np.zeros(bits // 8, np.uint8)
    for block, marked in marks.toLocalIterator():
        table[block << 12:(block + 1) << 12] = np.frombuffer(bytes(marked), np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(table)
    return short.union(saved(added(rows.mapInArrow(_count(lambda: shared.value), "lang string, phrase string, n long")), "phrases"))


def collocations(docs: DataFrame, least: int = 30, absorbed: int = 80, most: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``most`` closest phrases of two to four words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase.  Cut in two where its parts, counted ``l`` and
    ``r``, are most frequent, it scores 2000000 * a / (l + r), rounded down:
    a million if its parts never stand alone.  A phrase is left out if a longer
    one around it has at least ``absorbed`` percent of its count.
    """
    counts = phrase_counts(docs, least, lang, text)
    found = counts.where("phrase LIKE '% %'").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))")
    around = found.where("size(words) > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    found = found.join(around, ["lang", "phrase"], "left").where(F.coalesce(exact("around") * 100 < exact("a") * absorbed, F.lit(True)))
    cuts = found.select("lang", "phrase", "a", F.explode(F.expr("transform(sequence(1, size(words) - 1), k -> struct(k, array_join(slice(words, 1, k), ' ') AS left, array_join(slice(words, k + 1, 4), ' ') AS right))")).alias("cut"))
    part = lambda side, n: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    scored = cuts.select("lang", "phrase", "a", "cut.*").join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(20,0)) DIV (CAST(l AS DECIMAL(20,0)) + r)")
    scored = scored.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(counts.where("phrase = ''").select("lang", "n"), "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
