"""Find credentials in texts: three fixed patterns, and a small convolutional network for the rest.

Every run of at least ``LEAST_RUN`` credential characters is a candidate. The
patterns decide on the common shapes. The network reads what they leave of each
candidate together with the text around it, character by character. It is trained on findings: candidates from
the corpus, labelled by the patterns, and made-up credentials and harmless
look-alikes placed in the same surroundings. Its scores are calibrated on
findings held back from training, and its thresholds, one for each class of
lengths, are the highest ones that still find the required share of them.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.functions import ship_by_value
from orrery.llm.shingles import mix64, utf8_slices
from orrery.llm.tables import written

#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "network")
ASSIGN = re.compile(
    rb"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)"
)
RUN = re.compile(rb"[A-Za-z0-9+/_.=-]{16,}")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
LEAST_ASSIGNED = 6
#: Shorter runs are left to the patterns.
LEAST_RUN = 8

#: Findings of either label taken from the corpus, and made up besides.
CORPUS_FINDINGS = 2_000
MADE_UP_FINDINGS = 6_000
#: Characters that the network sees at once: some before the candidate, a piece of it, some after.
BEFORE, PIECE, AFTER = 24, 48, 8
WINDOW = BEFORE + PIECE + AFTER
WIDTH, FILTERS = 5, 24
POSITIONS = WINDOW - WIDTH + 1
#: Windows that start within so many bytes are scored together.
BLOCK = 8192
#: From each length on, the share of held-back credentials that the threshold must let the network find.
REQUIRED_RECALL = {LEAST_RUN: 0.95, 16: 0.98}

_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
_MARKS = b" \n\"':=.-_/+@,"
#: One channel per letter and mark, then: digit, other sign, upper case, part of the candidate.
CHANNELS = len(_LETTERS) + len(_MARKS) + 4
_CHANNEL = np.full(256, len(_LETTERS) + len(_MARKS) + 1)
for _i, _b in enumerate(_LETTERS + _MARKS):
    _CHANNEL[_b] = _i
    if _b in _LETTERS:
        _CHANNEL[_b - 32] = _i
_CHANNEL[list(b"0123456789")] = len(_LETTERS) + len(_MARKS)
#: Each byte's channels but for the last; none for zero, which stands for no text.
_CODES = np.zeros((256, CHANNELS), np.float32)
_CODES[np.arange(256), _CHANNEL] = 1
_CODES[65:91, -2] = 1
_CODES[0] = 0
_IN_RUN = np.array([RUN.fullmatch(bytes([b]) * 16) is not None for b in range(256)])


def _length_class(lengths: np.ndarray) -> np.ndarray:
    """The place in ``REQUIRED_RECALL``; parts shorter than the first belong to it."""
    return np.maximum(np.searchsorted(list(REQUIRED_RECALL), lengths, side="right") - 1, 0)


def _window_starts(length: int) -> list[int]:
    """Where the windows over a candidate of this length begin, from ``BEFORE`` characters ahead of it."""
    return [*range(0, length - PIECE, PIECE), max(0, length - PIECE)]


@dataclass(frozen=True)
class Finding:
    """A candidate with the bytes around it."""

    before: bytes
    value: bytes
    after: bytes

    def pieces(self) -> Iterator[tuple[bytes, int, int]]:
        """Windows over the whole candidate, however long, and where it lies in each."""
        text = self.before[-BEFORE:].rjust(BEFORE, b"\x00") + self.value + self.after[:AFTER]
        for at in _window_starts(len(self.value)):
            own = text[at : at + WINDOW]
            start = max(BEFORE - at, 0)
            yield own.ljust(WINDOW, b"\x00"), start, min(BEFORE + len(self.value) - at, WINDOW)


def _encoded(windows: list[tuple[bytes, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Windows as (rows, characters, channels), and which of their positions lie before the end of the text seen."""
    x = _CODES[np.frombuffer(b"".join(w for w, _, _ in windows), np.uint8).reshape(-1, WINDOW)]
    start, end = (np.array([w[k] for w in windows])[:, None] for k in (1, 2))
    at = np.arange(WINDOW)
    x[..., -1] = (at >= start) & (at < end)
    return x, at[:POSITIONS] <= end + AFTER - WIDTH


def _unfolded(x: np.ndarray) -> np.ndarray:
    """Every ``WIDTH`` neighbouring characters side by side."""
    n = x.shape[1] - WIDTH + 1
    return np.concatenate([x[:, k : k + n] for k in range(WIDTH)], axis=2)


@dataclass
class Network:
    """Convolution, then each filter's largest and mean response, then a weighted sum."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    calibration: tuple[float, float] = (1.0, 0.0)
    #: One for each class of lengths in ``REQUIRED_RECALL``.
    thresholds: tuple[float, ...] = (0.5,) * len(REQUIRED_RECALL)
    #: Per class, the shares of the held-back credentials and of the held-back harmless findings that reach it.
    recall: tuple[float, ...] = ()
    false_alarms: tuple[float, ...] = ()

    @classmethod
    def new(cls, rng: np.random.Generator) -> Network:
        fan = WIDTH * CHANNELS
        return cls(
            rng.normal(0, np.sqrt(2 / WIDTH / 3), (fan, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32),
            rng.normal(0, 0.2, 2 * FILTERS).astype(np.float32),
            np.zeros(1, np.float32),
        )

    def _forward(self, x: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        columns = _unfolded(x)
        active = np.maximum(columns @ self.filters + self.bias, 0) * seen[..., None]
        pooled = np.concatenate([active.max(axis=1), active.mean(axis=1)], axis=1)
        return columns, active, pooled, pooled @ self.weights + self.offset

    def run_scores(self, data: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """The highest output over the windows of each run ``(start, end)``.

        ``data`` holds texts with ``WINDOW`` zeros before and after each.
        Neighbouring windows share most of their text, so each byte is
        convolved once for all of them; only what marks the candidate is added
        per window.
        """
        lengths = runs[:, 1] - runs[:, 0]
        more = [(i, a) for i in np.flatnonzero(lengths > PIECE).tolist() for a in _window_starts(int(lengths[i]))[1:]]
        more = np.array(more, np.int64).reshape(-1, 2)
        of = np.concatenate([np.arange(len(runs)), more[:, 0]])
        at = runs[of, 0] - BEFORE + np.concatenate([np.zeros(len(runs), np.int64), more[:, 1]])

        filters = self.filters.reshape(WIDTH, CHANNELS, FILTERS)
        by_byte = _CODES @ filters
        marked = np.concatenate([np.zeros((1, FILTERS), np.float32), np.cumsum(filters[:, -1], axis=0)])
        # By how far the candidate's end lies ahead, from beyond the text seen, and then its start.
        past = WIDTH - AFTER - 1
        until_end = np.concatenate([np.full((1, FILTERS), -np.inf), np.zeros((-past - 1, FILTERS)), marked])
        marks = (until_end[:, None] - marked).reshape(-1, FILTERS).astype(np.float32)

        out = np.full(len(runs), -np.inf)
        short = lengths[of] <= PIECE // 3
        for chosen, positions in ((short, BEFORE + PIECE // 3 + AFTER - WIDTH + 1), (~short, POSITIONS)):
            own = np.flatnonzero(chosen)
            own = own[np.argsort(at[own], kind="stable")]
            for group in np.split(own, np.flatnonzero(np.diff(at[own] // BLOCK)) + 1) if len(own) else []:
                first = at[group[0]]
                part = data[first : at[group[-1]] + positions + WIDTH - 1]
                n = len(part) - WIDTH + 1
                response = by_byte[0][part[:n]] + self.bias
                for k in range(1, WIDTH):
                    response += by_byte[k][part[k : k + n]]
                place = at[group][:, None] + np.arange(positions)
                start, end = (runs[of[group], k][:, None] - place for k in (0, 1))
                active = response[place - first]
                active += marks[(np.clip(end, past, WIDTH) - past) * (WIDTH + 1) + np.clip(start, 0, WIDTH)]
                np.maximum(active, 0, out=active)
                pooled = np.concatenate([active.max(axis=1), active.sum(axis=1) / POSITIONS], axis=1)
                np.maximum.at(out, of[group], pooled @ self.weights + self.offset)
        return out

    def raw_scores(self, findings: list[Finding]) -> np.ndarray:
        """The highest output over each finding's windows."""
        gap = bytes(WINDOW)
        parts = [gap + f.before[-BEFORE:] + f.value + f.after[:AFTER] for f in findings]
        ends = np.cumsum([len(p) for p in parts]) - [len(f.after[:AFTER]) for f in findings]
        runs = np.stack([ends - [len(f.value) for f in findings], ends], axis=1).astype(np.int64)
        return self.run_scores(np.frombuffer(b"".join([*parts, gap]), np.uint8), runs)

    def probabilities(self, raw: np.ndarray) -> np.ndarray:
        """Calibrated probabilities of raw scores."""
        slope, offset = self.calibration
        return 1 / (1 + np.exp(-np.clip(slope * raw + offset, -30, 30)))

    def is_secret(self, raw: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether candidates with these raw scores and lengths reach the threshold of their class."""
        return self.probabilities(raw) >= np.array(self.thresholds)[_length_class(lengths)]

    def train(self, findings: list[Finding], y: np.ndarray, rng: np.random.Generator, epochs: int = 8) -> None:
        """Adam on the logistic loss."""
        pieces = [(w, label) for f, label in zip(findings, y) for w in f.pieces()]
        parameters = [self.filters, self.bias, self.weights, self.offset]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(pieces))
            for at in range(0, len(order), 64):
                batch = [pieces[i] for i in order[at : at + 64]]
                columns, active, pooled, raw = self._forward(*_encoded([w for w, _ in batch]))
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - np.array([label for _, label in batch])) / len(batch)
                to_pooled = error[:, None] * self.weights
                to_active = np.repeat(to_pooled[:, None, FILTERS:] / active.shape[1], active.shape[1], axis=1)
                peak = active.argmax(axis=1)[:, None, :]
                np.put_along_axis(
                    to_active, peak, np.take_along_axis(to_active, peak, axis=1) + to_pooled[:, None, :FILTERS], axis=1
                )
                to_active *= active > 0
                flat = to_active.reshape(-1, FILTERS)
                gradients = [columns.reshape(len(flat), -1).T @ flat, flat.sum(axis=0), pooled.T @ error, error.sum(keepdims=True)]
                step += 1
                for p, g, (m, v) in zip(parameters, gradients, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= (3e-3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)

    def calibrate(self, findings: list[Finding], y: np.ndarray) -> None:
        """Fit probabilities to held-back findings, and set the threshold by the required recall."""
        raw, (a, b) = self.raw_scores(findings), (1.0, 0.0)
        target = np.where(y == 1, 1 - 1 / (2 + y.sum()), 1 / (2 + (1 - y).sum()))
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(a * raw + b, -30, 30))) - target
            a, b = a - 0.05 * float((error * raw).mean()), b - 0.05 * float(error.mean())
        self.calibration = (max(a, 1e-3), b)
        found, lengths = self.probabilities(raw), np.array([len(f.value) for f in findings])
        own = _length_class(lengths)
        self.thresholds = tuple(
            float(np.sort(known)[int((1 - share) * len(known))]) if len(known := found[(y == 1) & (own == k)]) else 0.5
            for k, share in enumerate(REQUIRED_RECALL.values())
        )
        reached = self.is_secret(raw, lengths)
        self.recall, self.false_alarms = (
            tuple(float(reached[(y == label) & (own == k)].mean()) if ((y == label) & (own == k)).any() else float("nan") for k in range(len(REQUIRED_RECALL)))
            for label in (1, 0)
        )


def _base_spans(data: bytes, lowered: bytes) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` in bytes of what the patterns find."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(lowered) if m.end() - m.start(1) >= LEAST_ASSIGNED]
    for run in RUN.finditer(data):
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(data, *run.span())]
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(data, *run.span())]
    return spans


@dataclass
class Slice:
    """Some texts with their candidates."""

    #: Each text's bytes and the spans that the patterns find in it.
    texts: list[tuple[bytes, list[tuple[int, int, int]]]]
    #: All texts with ``WINDOW`` zeros before and after each, and where each starts.
    data: np.ndarray
    starts: np.ndarray
    #: ``(start, end)`` in ``data`` of all candidates, and whether the patterns found something in each.
    runs: np.ndarray
    hit: np.ndarray
    #: What the patterns leave of the candidates, where that is long enough to be one.
    rest: np.ndarray


def _runs(inside: np.ndarray) -> np.ndarray:
    """``(start, end)`` of all long enough runs."""
    runs = (np.flatnonzero(inside[1:] != inside[:-1]) + 1).reshape(-1, 2)
    return runs[runs[:, 1] - runs[:, 0] >= LEAST_RUN]


def _slices(texts: pa.Array) -> Iterator[Slice]:
    for data, bounds in utf8_slices(texts):
        raw = data.tobytes()
        lowered = raw.lower()
        own = [(raw[a:b], _base_spans(raw[a:b], lowered[a:b])) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
        gap = bytes(WINDOW)
        spread = np.frombuffer(gap + gap.join(t for t, _ in own) + gap, np.uint8)
        starts = bounds[:-1] + WINDOW * np.arange(1, len(bounds))
        inside = _IN_RUN[spread]
        runs = _runs(inside)
        hit = np.zeros(len(runs), bool)
        for at, (_, base) in zip(starts.tolist(), own):
            for s, _, e in base:
                hit[np.searchsorted(runs[:, 1], at + s, "right") : np.searchsorted(runs[:, 0], at + e)] = True
                inside[at + s : at + e] = False
        yield Slice(own, spread, starts, runs, hit, _runs(inside))


def _ranks(data: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """A random-looking number for each run, from the bytes at and around its ends."""
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    rank = np.zeros(len(runs), np.uint64)
    for at in (runs[:, 0] - 8, runs[:, 0], runs[:, 1] - 8, runs[:, 1]):
        rank = mix64(rank * np.uint64(3) + words[at].view(np.uint64)[:, 0])
    return (rank >> np.uint64(1)).astype(np.int64)


def made_up_findings(n: int, surroundings: list[Finding], seed: int = 0) -> tuple[list[Finding], np.ndarray]:
    """Random credentials of usual shapes (label 1) and harmless look-alikes (label 0), none of them real."""
    rng = random.Random(seed)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alnum = lower + lower.upper() + digits

    def some(alphabet: str, least: int, most: int) -> str:
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(least, most)))

    def word() -> str:
        return "".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))

    def capitals() -> str:
        """A harmless run of the corpus as a heading has it."""
        value = rng.choice(surroundings).value if surroundings else b""
        return (value.decode() or "".join(word() for _ in range(4)).ljust(8, "s")).upper()

    secret = [
        lambda: some(alnum, 20, 60),
        lambda: some(alnum + "+/", 38, 90) + rng.choice(["", "=", "=="]),
        lambda: some(lower, 2, 4) + rng.choice("_-") + some(alnum, 24, 44),
        lambda: ".".join(some(alnum + "_-", 20, 60) for _ in range(3)),
        lambda: some("0123456789abcdef", 24, 64),
        lambda: "AKIA" + some(lower.upper() + digits, 16, 16),
        lambda: some(alnum, 8, 15),
        lambda: rng.choice(["pwd", "pass", "pw", "key", "auth"]) + "=" + some(alnum, 8, 15),
        lambda: some(lower + lower.upper(), 20, 60),
        lambda: some(lower, 2, 4) + rng.choice("_-") + some(lower + lower.upper(), 20, 44),
    ]
    harmless = [
        lambda: some(digits, 16, 19),
        lambda: ".".join(some(digits, 1, 3) for _ in range(rng.randint(4, 6))).ljust(16, "0"),
        lambda: "-".join(word() for _ in range(4)) + "-" + some(digits, 1, 4),
        lambda: "/".join(word() for _ in range(5)) + f"/{some(digits, 1, 5)}.html",
        lambda: f"{word()}.{word()}.{some(digits, 1, 2)}.example.com",
        lambda: f"20{some(digits, 2, 2)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}T1{rng.randint(0, 9)}.{some(digits, 2, 2)}.{some(digits, 2, 6)}",
        lambda: "_".join(word() for _ in range(4)) + some(digits, 1, 3),
        lambda: "".join(word().capitalize() for _ in range(6)) + some(digits, 1, 2),
        lambda: rng.choice("=-_.") * rng.randint(16, 60) + some(digits, 1, 2),
        lambda: rng.choice("=-_.") * rng.randint(8, 60),
        lambda: (word() + word() + word() + word()).ljust(8, "s")[: rng.randint(8, 24)] + rng.choice(["", "."]),
        lambda: (word() + word() + word()).ljust(8, "s").capitalize(),
        capitals,
        capitals,
        lambda: rng.choice("-/_.").join(word() for _ in range(rng.randint(2, 3))).ljust(8, "e"),
        lambda: word() + "".join(word().capitalize() for _ in range(rng.randint(2, 4))) + "Name",
        lambda: f"{some(digits, 3, 4)}-{some(digits, 4, 6)}",
        lambda: f"20{some(digits, 2, 2)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}",
        lambda: some(digits, 8, 15),
    ]
    out, labels = [], []
    for i in range(n):
        around = rng.choice(surroundings) if surroundings else Finding(b" ", b"", b" ")
        out.append(Finding(around.before, rng.choice(secret if i % 2 else harmless)().encode(), around.after))
        labels.append(i % 2)
    return out, np.array(labels)


def fit_network(docs: DataFrame, text_column: str = "text", seed: int = 0) -> Network:
    """Train the network on findings of the whole corpus, ``CORPUS_FINDINGS`` of each label at the most, and made-up ones.

    An empty corpus leaves the made-up ones alone, and null texts have no findings.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of each label, only the findings that come first in the order below can be chosen.
        kept: dict[int, list[tuple[int, bytes, bytes, bytes]]] = {0: [], 1: []}
        for batch in batches:
            for part in _slices(batch.column(0)):
                ranks, raw = _ranks(part.data, part.runs), part.data.tobytes()
                for label, first in kept.items():
                    own = np.flatnonzero(part.hit == label)
                    known = np.unique(np.concatenate([ranks[own], np.array([f[0] for f in first], np.int64)]))
                    own = own[ranks[own] <= known[:CORPUS_FINDINGS][-1]] if len(own) else own
                    new = set(first)
                    for rank, (s, e) in zip(ranks[own].tolist(), part.runs[own].tolist()):
                        e = min(e, s + 4 * PIECE)
                        new.add((rank, raw[s:e], raw[s - BEFORE : s].lstrip(b"\x00"), raw[e : e + AFTER].rstrip(b"\x00")))
                    kept[label] = sorted(new)[:CORPUS_FINDINGS]
        rows = [(label, *f) for label, first in kept.items() for f in first]
        kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        columns = list(zip(*rows)) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["label", "rank", "value", "before", "after"]
        )

    found = written(
        docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(
            find, "label int, rank long, value binary, before binary, after binary"
        ),
        "findings",
    )
    findings, labels = [], []
    order = ["rank", "value", "before", "after"]
    for label in (0, 1):
        for r in found.where(F.col("label") == label).distinct().orderBy(*order).limit(CORPUS_FINDINGS).collect():
            findings.append(Finding(bytes(r["before"]), bytes(r["value"]), bytes(r["after"])))
            labels.append(label)
    harmless = [f for f, label in zip(findings, labels) if not label]
    more, more_labels = made_up_findings(MADE_UP_FINDINGS, harmless, seed)
    findings, y = findings + more, np.concatenate([np.array(labels, dtype=int), more_labels])
    rng = np.random.default_rng(seed)
    held = rng.random(len(y)) < 0.25
    network = Network.new(rng)
    network.train([f for f, h in zip(findings, held) if not h], y[~held], rng)
    network.calibrate([f for f, h in zip(findings, held) if h], y[held])
    return network


def _scan(texts: pa.Array, network: Network | None) -> Iterator[tuple[bytes, list[tuple[int, int, int]]]]:
    """Each text's bytes and its ``(start, kind, end)`` in bytes, in order."""
    for part in _slices(texts):
        if network:
            found = part.rest[network.is_secret(network.run_scores(part.data, part.rest), part.rest[:, 1] - part.rest[:, 0])]
            of = np.searchsorted(part.starts, found[:, 0], "right") - 1
            for i, (s, e) in zip(of.tolist(), (found - part.starts[of][:, None]).tolist()):
                part.texts[i][1].append((s, 3, e))
        yield from ((data, sorted(spans)) for data, spans in part.texts)


def secret_spans(text: Column, network: Network | None) -> Column:
    """An array of ``(kind, start, end)`` for each text, in code points and by start, then in the order of ``KINDS``.

    What the patterns find always stays. The network adds candidates, or what
    the patterns leave of them; without a network there are only the patterns. A null
    or empty text has no spans.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = [
            [{"kind": KINDS[k], "start": len(data[:s].decode()), "end": len(data[:e].decode())} for s, k, e in spans]
            for data, spans in _scan(texts, network)
        ]
        return pa.array(rows, pa.list_(span))

    return scan(text)


def redacted(text: Column, network: Network | None, placeholder: str = "[secret]") -> Column:
    """The text with a placeholder for every span found; spans that overlap become one. Null stays null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        out = []
        for data, spans in _scan(texts, network):
            parts, covered = [], 0
            for start, _, end in spans:
                if start >= covered:
                    parts += [data[covered:start], placeholder.encode()]
                covered = max(covered, end)
            out.append(b"".join([*parts, data[covered:]]).decode())
        return pa.array(out, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False))

    return redact(text)


ship_by_value(__name__)
