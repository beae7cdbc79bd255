"""Phrases that stick together, counted in weighted acyclic automata.

Word numbers are 64-bit hashes of a language and a word. A phrase of up to three words is a row of three
such numbers, zeros behind its last word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.components import stored
from cohortcast.llm.words import byte_set, hash_words, mix, slices, split_words

LONGEST = 3
_BREAKS = byte_set(*((b, b) for b in b".,;:!?"), (0x0A, 0x0D))
_WORDS = ~(_BREAKS | byte_set((0x09, 0x09), (0x20, 0x20)))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _runs(rows: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins in sorted rows."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for column in rows.T:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its length says."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def summed(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases in ascending order with the sums of their counts."""
    if not len(phrases):
        return phrases, counts
    order = np.lexsort(phrases.T[::-1])
    phrases = phrases[order]
    first = _runs(phrases)
    return phrases[first], np.add.reduceat(counts[order], first)


class CountAutomaton(NamedTuple):
    """A minimal acyclic automaton over words that gives each phrase its count.

    Arcs of one state are neighbours, in ascending order of ``words``; ``counts`` is the weight of the phrase that
    ends with the arc (0: none), and ``targets`` the state that follows. State ``s`` has the arcs from
    ``states[s]`` to ``states[s + 1]``; state 0 has none, and the last is the start.
    """

    words: np.ndarray
    counts: np.ndarray
    targets: np.ndarray
    states: np.ndarray

    @classmethod
    def build(cls, phrases: np.ndarray, counts: np.ndarray) -> CountAutomaton:
        """Build from ascending, distinct phrases.

        States are finished from the ends of the phrases to their beginnings. Finished states with equal arcs
        become one, so phrases whose continuations are alike share them.
        """
        arcs, sizes, made = [], [np.zeros(1, np.int64)], 1
        begins, after = np.zeros(0, np.int64), np.zeros(0, np.int32)  # first phrase and state of each prefix one word longer
        for depth in range(LONGEST - 1, -1, -1):
            longer = np.flatnonzero(phrases[:, depth])
            if not len(longer):
                continue
            rows = longer[_runs(phrases[longer, :depth + 1])]
            words = phrases[rows, depth]
            ends = phrases[rows, depth + 1] == 0 if depth + 1 < LONGEST else np.ones(len(rows), bool)
            weights = np.where(ends, counts[rows], 0)
            targets = np.zeros(len(rows), np.int32)
            targets[np.searchsorted(rows, begins, side="right") - 1] = after
            starts = _runs(phrases[rows, :depth])
            lengths = np.diff(np.append(starts, len(rows)))
            place = (np.arange(len(rows)) - np.repeat(starts, lengths)).astype(np.uint64)
            arc = mix(mix(words + weights.astype(np.uint64) * _STEP) + targets.astype(np.uint64) + place * _STEP)
            _, kept, state = np.unique(np.add.reduceat(arc, starts), return_index=True, return_inverse=True)
            order = np.argsort(kept)  # numbers that rise along the arcs take little space when compressed
            kept, state = kept[order], np.argsort(order)[state]
            lengths = lengths[kept]
            taken = _spans(starts[kept], lengths)
            arcs.append((words[taken], weights[taken], targets[taken]))
            sizes.append(lengths)
            begins, after = rows[starts], (made + state).astype(np.int32)
            made += len(kept)
        columns = zip(*arcs) if arcs else ([np.zeros(0, kind)] for kind in (np.uint64, np.int64, np.int32))
        return cls(*(np.concatenate(x) for x in columns), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]))

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases in no certain order, with their counts."""
        prefixes, states = np.zeros((1, LONGEST), np.uint64), np.array([len(self.states) - 2])
        found, counts = [prefixes[:0]], [self.counts[:0]]
        for depth in range(LONGEST):
            sizes = self.states[states + 1] - self.states[states]
            arcs = _spans(self.states[states], sizes)
            prefixes = np.repeat(prefixes, sizes, axis=0)
            prefixes[:, depth] = self.words[arcs]
            ends = self.counts[arcs] > 0
            found.append(prefixes[ends])
            counts.append(self.counts[arcs][ends])
            states = self.targets[arcs]
        return np.concatenate(found), np.concatenate(counts)

    def compose(self, phrases: np.ndarray) -> np.ndarray:
        """Follow all phrases at once and return their counts; 0 for those that the automaton doesn't know."""
        states, counts = np.full(len(phrases), len(self.states) - 2), np.zeros(len(phrases), np.int64)
        for depth in range(LONGEST):
            going = np.flatnonzero(phrases[:, depth] != 0)
            low, high = self.states[states[going]], self.states[states[going] + 1]
            end, wanted = high.copy(), phrases[going, depth]
            while (low < high).any():
                middle = (low + high) // 2
                less = (low < high) & (self.words[np.minimum(middle, len(self.words) - 1)] < wanted)
                low, high = np.where(less, middle + 1, low), np.where(less, high, np.minimum(high, middle))
            known = low < end
            known[known] = self.words[low[known]] == wanted[known]
            arc = low[known]
            counts[going] = 0
            states[going] = 0
            counts[going[known]], states[going[known]] = self.counts[arc], self.targets[arc]
        return counts

    def to_bytes(self) -> bytes:
        """The automaton as bytes that compress well."""
        sizes = np.array([len(self.words), len(self.states)], np.int64)
        steps = (np.diff(self.states, prepend=0).astype(np.int32), np.diff(self.targets, prepend=np.int32(0)))
        return b"".join(x.tobytes() for x in (sizes, self.words, self.counts, *steps))

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        arcs, states = np.frombuffer(data, np.int64, 2).tolist()
        steps = np.frombuffer(data, np.int32, states + arcs, 16 + 16 * arcs)
        return cls(np.frombuffer(data, np.uint64, arcs, 16), np.frombuffer(data, np.int64, arcs, 16 + 8 * arcs),
                   np.cumsum(steps[states:], dtype=np.int32), np.cumsum(steps[:states], dtype=np.int64))


def _ranges(numbers: np.ndarray, phrases: np.ndarray, count: int) -> np.ndarray:
    """The range of each phrase, a column of places in ``numbers``, by a hash of its first word.

    The phrases that go on after a first word are spread over a sixteenth of all ranges by their second
    word, so that the most frequent words don't fill a range by themselves.
    """
    base = (mix(numbers) % np.uint64(count)).astype(np.int32)
    spread = np.where(numbers == 0, 0, mix(numbers + _STEP) % np.uint64(1 + count // 16)).astype(np.int32)
    return (base[phrases[0]] + spread[phrases[1]]) % count


def _counted(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str], list[str]]:
    """All phrases of a batch with their counts.

    A phrase is a column of places in the first result, which holds zero and then the ascending word
    numbers. The last two are those words and their languages.
    """
    words = split_words(batch["text"], _WORDS, lower=True)
    langs = batch["lang"].fill_null("und").dictionary_encode()
    names = langs.dictionary.to_pylist()
    rows = np.repeat(np.arange(batch.num_rows, dtype=np.int32), np.diff(words.rows))
    lang = langs.indices.to_numpy()[rows]
    numbers = mix(words.hashes + mix(hash_words(names) + _STEP)[lang]) if len(rows) else words.hashes
    breaks = np.cumsum(_BREAKS[words.bytes], dtype=np.int32)[words.starts] if len(rows) else rows
    joined = (rows[1:] == rows[:-1]) & (breaks[1:] == breaks[:-1])
    known, first, place = np.unique(numbers, return_index=True, return_inverse=True)
    raw = words.bytes.tobytes()
    spelled = [raw[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
    langs = [names[i] for i in lang[first]]
    place = (place + 1).astype(np.int32)
    del words, rows, lang, numbers, breaks, raw

    runs = [np.ones(len(place), bool), joined, joined[1:] & joined[:-1]]
    bits = len(known).bit_length()
    if LONGEST * bits <= 64:  # a phrase is one number
        packed = []
        for length, run in enumerate(runs, 1):
            total = np.zeros(run.sum(), np.uint64)
            for i in range(length):
                total |= place[i:len(run) + i][run].astype(np.uint64) << np.uint64(bits * (LONGEST - 1 - i))
            packed.append(total)
        packed = np.concatenate(packed)
        packed.sort()
        starts = _runs(packed[:, None])
        counts, packed = np.diff(starts, append=len(packed)), packed[starts]
        mask = np.uint64((1 << bits) - 1)
        phrases = np.stack([(packed >> np.uint64(bits * (LONGEST - 1 - i)) & mask).astype(np.int32) for i in range(LONGEST)])
    else:
        parts = [np.stack([place[i:len(run) + i][run] if i < length else np.zeros(run.sum(), np.int32) for i in range(LONGEST)], axis=1)
                 for length, run in enumerate(runs, 1)]
        phrases, counts = summed(np.concatenate(parts), np.ones(sum(map(len, parts)), np.int64))
        phrases = phrases.T
    return np.concatenate([np.zeros(1, np.uint64), known]), phrases, counts, spelled, langs


def _automata(table: pa.Table, column: str = "automaton") -> Iterator[CountAutomaton]:
    return (CountAutomaton.from_bytes(x.as_py()) for x in table[column])


def _words(table: pa.Table, name: str) -> list:
    return [x for chunk in table[name].chunks for x in chunk.flatten().to_pylist()]


def _parts(phrases: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The first parts and the rests of phrases cut after one word and after two."""
    none = np.zeros(len(phrases), np.uint64)
    a, b, c = phrases.T
    return ([np.stack(x, axis=1) for x in ((a, none, none), (a, b, none))],
            [np.stack(x, axis=1) for x in ((b, c, none), (c, none, none))])


def collocations(documents: DataFrame, least: int = 10, cover_percent: int = 50, best: int = 2000, range_bytes: int = 4 << 20) -> DataFrame:
    """The phrases of two and three words whose parts most often stand together, for each language.

    ``documents`` needs ``text`` and ``lang`` (null: ``und``); other columns are ignored. A-Z is lower-cased. Sentence marks
    and line breaks end a piece of text, spaces and tabs a word, and a phrase lies within one piece. ``a`` counts all
    its occurrences, ``n`` the language's words. Phrases with ``a`` of ``least`` or more are candidates. A cut
    of a phrase gives the counts ``l`` and ``r`` of its two parts and the score ``1000000 * a * a / (l * r)``, rounded down;
    the cut with the lowest score counts, and among equals the first. A candidate that lies in a longer one with
    at least ``cover_percent`` percent of its count is left out. The ``best`` of each language are ranked by score, count and
    spelling. Null and empty texts hold no words; repeated rows count each time; an empty table gives
    an empty result.

    Each block of text gives one automaton of counts per range of phrase beginnings; the automata of a
    range are united in one task, and there are as many ranges as ``range_bytes`` goes into the text. Only
    frequent phrases go on: each range asks the others once for each part that its candidates need.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, -(-size // range_bytes))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=range_bytes):
            pa.default_memory_pool().release_unused()
            numbers, phrases, counts, spelled, langs = _counted(batch)
            at = _ranges(numbers, phrases, ranges)
            alone = phrases[1] == 0
            spelled, langs, own = np.array(spelled, object), np.array(langs, object), at[alone]
            order = np.argsort(at, kind="stable")
            limits = np.searchsorted(at[order], np.arange(ranges + 1))
            rows = [(i, order[a:b]) for i, (a, b) in enumerate(zip(limits[:-1], limits[1:])) if a < b]
            words = np.argsort(own, kind="stable")
            starts = np.searchsorted(own[words], np.arange(ranges + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in rows], pa.int64()), pa.array([CountAutomaton.build(numbers[phrases[:, x].T], counts[x]).to_bytes() for _, x in rows], pa.binary()),
                 *(pa.array([column[words[starts[i]:starts[i + 1]]] for i, _ in rows], pa.list_(pa.string())) for column in (spelled, langs))],
                ["range", "automaton", "words", "langs"])

    def united(key: tuple, table: pa.Table) -> pa.Table:
        parts = [a.phrases() for a in _automata(table)]
        phrases, counts = summed(np.concatenate([p for p, _ in parts]), np.concatenate([c for _, c in parts]))
        alone = phrases[:, 1] == 0
        single = np.concatenate([np.sort(p[p[:, 1] == 0, 0]) for p, _ in parts])
        _, first = np.unique(single, return_index=True)
        spelled, langs = (np.array(_words(table, name), object)[first] for name in ("words", "langs"))
        names, lang = np.unique(langs.astype(str), return_inverse=True)
        totals = np.zeros(len(names), np.int64)
        np.add.at(totals, lang, counts[alone])
        often = counts >= least
        row = [key[0].as_py(), CountAutomaton.build(phrases[often], counts[often]).to_bytes(),
               spelled[often[alone]].tolist(), langs[often[alone]].tolist(), names.tolist(), totals.tolist()]
        kinds = [pa.int64(), pa.binary(), *[pa.list_(pa.string())] * 3, pa.list_(pa.int64())]
        return pa.table([pa.array([x], kind) for x, kind in zip(row, kinds)], ["range", "automaton", "words", "langs", "names", "totals"])

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, automaton in zip(batch["range"].to_pylist(), _automata(batch)):
                phrases, counts = automaton.phrases()
                two, three = (phrases[:, 1] != 0) & (phrases[:, 2] == 0), phrases[:, 2] != 0
                firsts, rests = _parts(phrases)
                wanted = [firsts[0][two | three], rests[0][two | three], firsts[1][three], rests[1][three]]
                longer = [np.where(x[:, 1] != 0, np.broadcast_to(c, len(x)), 0)
                          for x, c in zip(wanted, (0, counts[two | three], counts[three], 0))]
                wanted, longer = np.concatenate(wanted), np.concatenate(longer)
                order = np.lexsort((-longer, *wanted.T[::-1]))
                order = order[_runs(wanted[order])]
                wanted, longer = wanted[order], longer[order]
                at = _ranges(wanted.reshape(-1), np.arange(wanted.size).reshape(-1, LONGEST).T, ranges)
                targets = np.unique(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(targets, pa.int64()), pa.array(np.full(len(targets), source)), *(pa.array([x[at == t].tobytes() for t in targets], pa.binary()) for x in (wanted, longer))],
                    ["range", "source", "parts", "longer"])

    def answered(found: pa.Table, requests: pa.Table) -> pa.Table:
        automaton = next(_automata(found))
        own = np.sort(automaton.phrases()[0][automaton.phrases()[0][:, 1] == 0, 0])
        spelled, langs = (np.array([*_words(found, name), None], object) for name in ("words", "langs"))
        rows, covers = [], [np.zeros((0, LONGEST + 1), np.uint64)]
        for source, parts, longer in zip(*(requests[name].to_pylist() for name in ("source", "parts", "longer"))):
            wanted = np.frombuffer(parts, np.uint64).reshape(-1, LONGEST)
            place = np.where(wanted[:, 1] == 0, np.searchsorted(own, wanted[:, 0]), len(own))
            rows.append((source, parts, automaton.compose(wanted).tobytes(), spelled[place].tolist(), langs[place].tolist()))
            covers.append(np.column_stack([wanted, np.frombuffer(longer, np.uint64)])[wanted[:, 1] != 0])
        covers = np.concatenate(covers)
        rows.append((found["range"][0].as_py(), covers[:, :LONGEST].tobytes(), covers[:, LONGEST].tobytes(), None, None))
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.string())))],
                        ["range", "parts", "counts", "words", "langs"])

    def scored(found: pa.Table, answers: pa.Table) -> pa.Table:
        phrases, counts = next(_automata(found)).phrases()
        phrases, counts = phrases[phrases[:, 1] != 0], counts[phrases[:, 1] != 0]
        cover = answers["words"].is_null().to_numpy()

        def read(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            rows = answers.filter(pa.array(chosen))
            return (np.frombuffer(b"".join(rows["parts"].to_pylist()), np.uint64).reshape(-1, LONGEST),
                    np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int64))

        parts, sums = read(~cover)
        order = np.lexsort(parts.T[::-1])
        places = CountAutomaton.build(parts[order], order + 1)
        inside, longer = read(cover)
        order = np.lexsort((-longer, *inside.T[::-1]))
        order = order[_runs(inside[order])]
        order = order[longer[order] > 0]
        covered = CountAutomaton.build(inside[order], longer[order]).compose(phrases)
        kept = 100 * covered < cover_percent * counts
        phrases, counts = phrases[kept], counts[kept].astype(object)

        firsts, rests = _parts(phrases)
        sums = np.concatenate([[0], sums]).astype(object)
        three = phrases[:, 2] != 0
        l, r = ([sums[places.compose(x)] for x in cut] for cut in (firsts, rests))
        score, second = (1_000_000 * counts * counts // np.where(x * y == 0, 1, x * y) for x, y in zip(l, r))
        later = three & (second < score)
        spelled, langs = (np.array([None, *_words(answers.filter(pa.array(~cover)), name)], object) for name in ("words", "langs"))
        words = [spelled[places.compose(x)] for x in (firsts[0], np.column_stack([phrases[:, 1], 0 * phrases[:, :2]]), rests[1])]
        return pa.table({
            "lang": pa.array(langs[places.compose(firsts[0])], pa.string()),
            "phrase": pa.array([" ".join(x[:3 if y else 2]) for x, y in zip(zip(*words), three)], pa.string()),
            **{name: pa.array(x.astype(np.int64)) for name, x in
               (("a", counts), ("l", np.where(later, l[1], l[0])), ("r", np.where(later, r[1], r[0])), ("score", np.where(later, second, score)))}})

    texts = "words array<string>, langs array<string>"
    found = stored(documents.select("text", "lang").mapInArrow(blocks, f"range long, automaton binary, {texts}").groupBy("range")
                   .applyInArrow(united, f"range long, automaton binary, {texts}, names array<string>, totals array<long>"), "phrases")
    kept = found.select("range", "automaton", "words", "langs").groupBy("range")
    requests = found.select("range", "automaton").mapInArrow(asked, "range long, source long, parts binary, longer binary")
    answers = kept.cogroup(requests.groupBy("range")).applyInArrow(answered, f"range long, parts binary, counts binary, {texts}")
    candidates = kept.cogroup(answers.groupBy("range")).applyInArrow(scored, "lang string, phrase string, a long, l long, r long, score long")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    top = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= best)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    n = found.select(F.explode(F.arrays_zip("names", "totals")).alias("x")).groupBy(F.col("x.names").alias("lang")).agg(F.sum("x.totals").alias("n"))
    return ranked.join(n, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
