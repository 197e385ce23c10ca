"""Personal data: fixed patterns, and a recurrent tagger for spellings that they miss.

Four kinds are found: e-mail addresses, IP addresses, payment cards and phone
numbers. Patterns give the base spans, which always stay. Their matches in a
bounded sample of documents are also the labelled spans from which a tagger
learns: a bidirectional LSTM over characters with CRF transitions, in NumPy. Each
labelled span is learned as it stands and respelled (``name @ host [.] org``,
``10[.]0[.]0[.]1``, a phone number without its plus), so the tagger adds what
people write to get around patterns.

Texts are tagged in overlapping windows, and all spans of a text are reconciled: one
that lies whole inside some window wins over those that an edge cuts, a longer one
over a shorter one, and cut ones that overlap are joined. A window with neither a
digit nor an at sign is skipped, so an address spelled with the words "at" and "dot"
is not found. An added span has to pass the checks of its kind (parts up to 255, check digit, number of
digits).
"""

from __future__ import annotations

import bisect
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import slices

KINDS = ["email", "ip", "card", "phone"]
#: Most documents that are searched for labelled spans, and most pieces of text that the tagger learns from.
SAMPLE_DOCUMENTS, SAMPLE_PIECES = 20_000, 2_000
#: Characters of a window, and from the start of one to the next.
WINDOW, STRIDE = 64, 16
#: Size of a character's vector and of each direction's state.
EMBEDDED, STATE = 12, 16
#: Windows cut from the pieces, steps of the training, and windows of a step.
CUT_WINDOWS, STEPS, TOGETHER = 6000, 240, 128

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # kind, start, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the at signs outwards, which stays linear in a long run of letters."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        host = _DOMAIN.match(text, at) if start < at else None
        free = host.end() if host else at + 1
        if host:
            yield start, free
        at = text.find("@", free)


def _is_octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Four neighbouring numbers of each dotted run at a time."""
    for run in _DOTTED.finditer(text):
        parts, start = run[0].split("."), run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k: k + 4]
            end = start + sum(map(len, four)) + 3
            if all(map(_is_octet, four)):
                yield start, end
            start = end + 1


def has_check_digit(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _is_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and has_check_digit(digits)


def base_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and then by start."""
    out = [(0, a, b) for a, b in _emails(text)] if "@" in text else []
    out += [(1, a, b) for a, b in _addresses(text)]
    out += [(2, m.start(), m.end()) for m in _CARD.finditer(text) if _is_card(_NOT_DIGIT.sub("", m[0]))]
    if "+" in text:
        out += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return out


def is_plausible(kind: int, found: str) -> bool:
    """The checks of a kind for a span in free spelling."""
    digits = _NOT_DIGIT.sub("", found)
    if kind == 0:
        plain = re.sub(r"[\x20(\[]*([@.])[\x20)\]]*", r"\1", found)
        return [*_emails(plain)] == [(0, len(plain))]
    if kind == 1:
        parts = re.findall("[0-9]+", found)
        return len(parts) == 4 and all(map(_is_octet, parts))
    return _is_card(digits) if kind == 2 else 9 <= len(digits) <= 15


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def symbols(codes: np.ndarray) -> np.ndarray:
    """Input symbols: ASCII characters as they are with all digits alike, and one symbol for everything else."""
    out = np.where(codes < 128, codes, 128).astype(np.int64)
    out[(codes >= 48) & (codes <= 57)] = 48
    return out


def _may_hold(codes: np.ndarray) -> np.ndarray:
    return ((codes >= 48) & (codes <= 57)) | (codes == 64)


def tags_of(spans: list[Span], size: int) -> np.ndarray:
    """0 outside, ``1 + 2 * kind`` for the first character of a span and ``2 + 2 * kind`` for its others."""
    out = np.zeros(size, np.uint8)
    for kind, a, b in reversed(spans):
        out[a:b] = 2 + 2 * kind
        out[a] = 1 + 2 * kind
    return out


def spans_of(tags: np.ndarray) -> list[Span]:
    """Spans in a sequence of tags; one whose first character was missed still counts."""
    kind = (tags.astype(int) - 1) // 2
    opens = (tags > 0) & ((tags % 2 == 1) | (kind != np.concatenate(([-1], kind[:-1]))))
    ends = np.flatnonzero(np.concatenate((opens[1:] | (kind[1:] != kind[:-1]), [True])))
    return [(int(kind[a]), int(a), int(ends[np.searchsorted(ends, a)]) + 1) for a in np.flatnonzero(opens)]


class Tagger:
    """A bidirectional LSTM with a CRF on top. Arrays have the axes time, direction, window, value."""

    TAGS = 1 + 2 * len(KINDS)

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)

        def start(*shape):
            return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

        self.w = {"symbol": start(129, EMBEDDED), "input": start(2, EMBEDDED, 4 * STATE), "state": start(2, STATE, 4 * STATE),
                  "bias": np.zeros((2, 1, 4 * STATE), np.float32), "out": start(2, STATE, self.TAGS), "tag": np.zeros(self.TAGS, np.float32),
                  "next": np.zeros((self.TAGS, self.TAGS), np.float32)}
        self.w["bias"][..., STATE: 2 * STATE] = 1  # remember at first
        # an inner tag follows only a tag of its own kind
        self.barred = np.zeros((self.TAGS, self.TAGS), np.float32)
        for t in range(2, self.TAGS, 2):
            self.barred[[k for k in range(self.TAGS) if k not in (t - 1, t)], t] = -15

    def _read(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Scores of every tag for symbols ``x`` (time, window)."""
        w, n = self.w, STATE
        e = w["symbol"][x]
        both = np.stack([e, e[::-1]], 1)
        z_in = both @ w["input"] + w["bias"]
        h = c = np.zeros((2, x.shape[1], n), np.float32)
        states = np.empty((len(x), *h.shape), np.float32)
        for t, z in enumerate(z_in):
            z += h @ w["state"]
            z[..., : 3 * n] *= 0.5
            np.tanh(z, out=z)
            z[..., : 3 * n] = 0.5 * z[..., : 3 * n] + 0.5
            before, h_before = c, h
            c = z[..., n: 2 * n] * c + z[..., :n] * z[..., 3 * n:]
            top = np.tanh(c)
            h = states[t] = z[..., 2 * n: 3 * n] * top
            if keep is not None:
                keep.append((z, before, top, h_before))
        if keep is not None:
            keep += [both, states]
        return states[:, 0] @ w["out"][0] + states[::-1, 1] @ w["out"][1] + w["tag"]

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood of tags ``y``."""
        w, n, keep = self.w, STATE, []
        score = self._read(x, keep)
        both, states = keep[-2:]
        steps, size = x.shape
        follow, emit = np.exp(w["next"] + self.barred), np.exp(score - score.max(2, keepdims=True))
        ahead, back = np.empty_like(emit), np.ones_like(emit)
        ahead[0] = emit[0]
        for t in range(1, steps):
            ahead[t] = (ahead[t - 1] / ahead[t - 1].sum(1, keepdims=True)) @ follow * emit[t]
        for t in range(steps - 2, -1, -1):
            b = emit[t + 1] * back[t + 1]
            back[t] = (b / b.sum(1, keepdims=True)) @ follow.T
        likely = ahead * back
        likely /= likely.sum(2, keepdims=True)
        pairs = np.zeros_like(follow)
        for t in range(1, steps):
            a, b = ahead[t - 1], emit[t] * back[t]
            pairs += (a / np.einsum("bi,ij,bj->b", a, follow, b, optimize=True)[:, None]).T @ b * follow
        np.subtract.at(pairs, (y[:-1].ravel(), y[1:].ravel()), 1)
        likely[np.arange(steps)[:, None], np.arange(size), y] -= 1
        d = likely / size
        out = {"next": pairs / size, "tag": d.sum((0, 1)),
               "out": np.stack([np.einsum("tbh,tbk->hk", s, d, optimize=True) for s in (states[:, 0], states[::-1, 1])])}
        d_state = np.stack([d @ w["out"][0].T, (d @ w["out"][1].T)[::-1]], 1)
        dz, dh, dc = np.empty((steps, 2, size, 4 * n), np.float32), 0, 0
        for t in range(steps - 1, -1, -1):
            z, before, top, _ = keep[t]
            i, f, o, g = (z[..., k * n: (k + 1) * n] for k in range(4))
            dh = dh + d_state[t]
            dc = dc + dh * o * (1 - top * top)
            dz[t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * top * o * (1 - o), dc * i * (1 - g * g)], -1)
            dh, dc = dz[t] @ w["state"].transpose(0, 2, 1), dc * f
        earlier = np.stack([k[3] for k in keep[:steps]])
        out["state"] = np.einsum("tdbh,tdbz->dhz", earlier, dz, optimize=True)
        out["input"] = np.einsum("tdbe,tdbz->dez", both, dz, optimize=True)
        out["bias"] = dz.sum((0, 2))[:, None]
        de = dz @ w["input"].transpose(0, 2, 1)
        out["symbol"] = np.zeros_like(w["symbol"])
        np.add.at(out["symbol"], x, de[:, 0] + de[::-1, 1])
        return out

    def learn(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator, steps: int = STEPS) -> None:
        """Adam on random windows, with gradients of bounded length and a falling step size."""
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for k in range(1, steps + 1):
            chosen = rng.integers(0, x.shape[1], TOGETHER)
            slopes = self._slopes(x[:, chosen], y[:, chosen])
            long = max(1.0, float(np.sqrt(sum((s * s).sum() for s in slopes.values()))) / 5)
            rate = 0.02 * min(1.0, 2 * (1 - (k - 1) / steps))
            for name, s in slopes.items():
                s = s / long
                mean[name] += 0.1 * (s - mean[name])
                square[name] += 0.01 * (s * s - square[name])
                self.w[name] -= rate * (mean[name] / (1 - 0.9**k)) / (np.sqrt(square[name] / (1 - 0.99**k)) + 1e-6)

    def tag(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of each window (window, time)."""
        score, follow = self._read(x.T), self.w["next"] + self.barred
        best, came = score[0], np.empty(score.shape, np.int8)
        for t in range(1, len(score)):
            ways = best[:, :, None] + follow
            came[t] = ways.argmax(1)
            best = ways.max(1) + score[t]
        out = np.empty(x.shape, np.uint8)
        out[:, -1] = best.argmax(1)
        rows = np.arange(len(x))
        for t in range(len(score) - 1, 0, -1):
            out[:, t - 1] = came[t][rows, out[:, t]]
        return out


def respelled(kind: int, found: str, rng: np.random.Generator) -> str:
    """A labelled span as people write it to get around patterns."""
    pick = lambda *ways: ways[rng.integers(len(ways))]
    if kind == 0:
        # addresses of one corpus can look alike, so some lose their digits or the first part of their host
        name, host = re.sub("[0-9]", pick("", "0", "x"), found).split("@")
        if host.count(".") > 1 and rng.random() < 0.5:
            host = host.partition(".")[2]
        return name + pick(" @ ", "[@]", "(@)", "@ ") + host.replace(".", pick(".", " . ", "[.]", "(.)"))
    if kind == 1:
        return found.replace(".", pick("[.]", " . ", "(.)", ". "))
    if kind == 2:
        digits, between = _NOT_DIGIT.sub("", found), pick(".", "/", "_", " - ", "  ")
        return between.join(digits[k: k + 4] for k in range(0, len(digits), 4))
    return pick(found[1:], "00" + found[1:], found.replace(" ", "/"), found.replace("-", " - "))


def windows_to_learn(pieces: list[tuple[str, np.ndarray]], rng: np.random.Generator, size: int = CUT_WINDOWS) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and tags (time, window) of windows cut anywhere in the pieces; half of those with a span are respelled."""
    with_span, without = ([p for p in pieces if p[1].any() == has] for has in (True, False))
    by_kind = [[p for p in with_span if (np.isin(p[1], (1 + 2 * k, 2 + 2 * k))).any()] for k in range(len(KINDS))]
    pools = [p for p in by_kind if p] + [without or with_span]
    x, y = np.full((size, WINDOW), 32, np.int64), np.zeros((size, WINDOW), np.int64)
    for row in range(size):
        pool = pools[row % len(pools)]
        text, tags = pool[rng.integers(len(pool))]
        if rng.random() < 0.5:
            done, parts, marks = 0, [], []
            for kind, a, b in spans_of(tags):
                # one at the edge of its piece may be cut
                new = respelled(kind, text[a:b], rng) if a and b < len(text) else text[a:b]
                parts += [text[done:a], new]
                marks += [np.zeros(a - done, np.uint8), tags_of([(kind, 0, len(new))], len(new))]
                done = b
            text, tags = "".join([*parts, text[done:]]), np.concatenate([*marks, np.zeros(len(text) - done, np.uint8)])
        codes = symbols(code_points(text))
        # names differ from document to document
        letters = (codes >= 97) & (codes <= 122) & (tags > 0) & (rng.random(len(codes)) < 0.5)
        codes[letters] = rng.integers(97, 123, letters.sum())
        start = rng.integers(0, max(1, len(codes) - WINDOW + 1))
        part = codes[start: start + WINDOW]
        x[row, : len(part)], y[row, : len(part)] = part, tags[start: start + WINDOW]
    return x.T, y.T


def _pieces(text: str) -> Iterator[tuple[str, np.ndarray]]:
    """Stretches of a window around each digit or at sign, with the tags of their base spans."""
    at = np.flatnonzero(_may_hold(code_points(text)))
    if len(at):
        tags = tags_of(base_spans(text), len(text))
        for group in np.split(at, np.flatnonzero(np.diff(at) > WINDOW) + 1):
            a, b = max(0, group[0] - WINDOW // 2), min(len(text), group[0] + 3 * WINDOW // 2)
            yield text[a:b], tags[a:b]


def _texts_that_may_hold(column: pa.Array) -> np.ndarray:
    out = np.zeros(len(column), bool)
    for at, to, raw, bounds in slices(column):
        hits = np.concatenate(([0], np.cumsum(_may_hold(raw))))
        out[at:to] = hits[bounds[1:]] > hits[bounds[:-1]]
    return out


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Tagger | None:
    """A tagger from the base spans of at most ``SAMPLE_DOCUMENTS`` documents; None when they hold none."""
    schema = pa.schema([("order", pa.int64()), ("piece", pa.string()), ("tags", pa.binary())])
    of = max(1, docs.count() // SAMPLE_DOCUMENTS)
    order = F.xxhash64(F.col(id_col), F.lit("sample"))
    sample = docs.where(F.col(text_col).isNotNull() & (F.pmod(order, F.lit(of)) == 0)).select(order.alias("order"), text_col)

    def run(batches):
        for b in batches:
            b = b.filter(pa.array(_texts_that_may_hold(b.column(1))))
            rows = [(k, piece, tags.tobytes()) for k, text in zip(b.column(0).to_pylist(), b.column(1), strict=True) for piece, tags in _pieces(text.as_py())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    found = sample.mapInArrow(run, "order long, piece string, tags binary").orderBy("order", "piece").limit(SAMPLE_PIECES).collect()
    pieces = [(r.piece, np.frombuffer(r.tags, np.uint8)) for r in found]
    if not any(tags.any() for _, tags in pieces):
        return None
    tagger, rng = Tagger(), np.random.default_rng(2)
    tagger.learn(*windows_to_learn(pieces, rng), rng)
    return tagger


def reconciled(found: list[tuple[bool, int, int, int]]) -> list[Span]:
    """Spans of one text from ``(cut, kind, start, end)`` of all its windows, none overlapping another."""
    # none overlaps another, so those in the way of a new one are neighbours in the order of their starts
    starts, out = [], []
    # whole spans first, the longest leading; then the cut ones from left to right
    for cut, kind, a, b in sorted(found, key=lambda s: (s[0], s[2] if s[0] else s[2] - s[3])):
        first, last = bisect.bisect_right(starts, a), bisect.bisect_left(starts, b)
        if first and out[first - 1][3] > a:
            first -= 1
        if first == last:
            starts.insert(first, a)
            out.insert(first, (cut, kind, a, b))
        elif cut and last - first == 1 and out[first][:2] == (True, kind):
            out[first] = (True, kind, out[first][2], max(b, out[first][3]))
    return [s[1:] for s in out]


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger sees in each text, from all its windows together."""
    owner, places, windows = [], [], [np.zeros((0, WINDOW), np.int64)]
    for k, text in enumerate(texts):
        codes = code_points(text)
        last = np.unique(np.flatnonzero(_may_hold(codes)) // STRIDE)
        starts = np.unique(last[:, None] - np.arange(WINDOW // STRIDE)) * STRIDE
        padded = np.concatenate([np.full(WINDOW, 32), symbols(codes), np.full(WINDOW, 32)])
        windows.append(padded[starts[:, None] + WINDOW + np.arange(WINDOW)])
        owner += [k] * len(starts)
        places += starts.tolist()
    windows, found = np.concatenate(windows), [[] for _ in texts]
    for first in range(0, len(owner), 2000):
        part = slice(first, first + 2000)
        for k, start, tags in zip(owner[part], places[part], tagger.tag(windows[part]), strict=True):
            for kind, a, b in spans_of(tags) if tags.any() else []:
                a, b, cut = start + a, min(start + b, len(texts[k])), a == 0 or b == WINDOW
                if 0 <= a < b:
                    found[k].append((cut, kind, a, b))
    return list(map(reconciled, found))


def added_spans(text: str, base: list[Span], seen: list[Span]) -> list[Span]:
    """Spans of the tagger that touch no base span, end where a word or number does, and pass the checks of their kind."""
    taken = np.zeros(len(text) + 1, bool)
    for _, a, b in base:
        taken[a:b] = True
    return [(k, a, b) for k, a, b in seen if not taken[a:b].any() and not text[max(0, a - 1): a].isalnum() and not text[b: b + 1].isalnum()
            and is_plausible(k, text[a:b])]


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def personal_report(docs: DataFrame, tagger: Tagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_added``.

    The counts and the digest cover the base spans, ``spans`` lists all of them as ``kind:start:end`` by kind and start,
    in characters. A null or empty text has none. Repeated rows are reported each; nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"]
    schema = pa.schema([(n, pa.string() if n in ("base_sha256", "spans") else pa.int64()) for n in names])
    nothing = (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0)

    def run(batches):
        for b in batches:
            rows = [nothing] * b.num_rows
            some = np.flatnonzero(_texts_that_may_hold(b.column(1)))
            for at in range(0, len(some), 64):
                part = some[at: at + 64]
                texts = b.column(1).take(pa.array(part)).to_pylist()
                seen = tagged_spans(texts, shared.value) if shared.value else [[]] * len(texts)
                for k, text, also in zip(part, texts, seen, strict=True):
                    base = base_spans(text)
                    more = added_spans(text, base, also)
                    kinds = [s[0] for s in base]
                    rows[k] = (*(kinds.count(i) for i in range(4)), hashlib.sha256(listed(base).encode()).hexdigest(), listed(base + more), len(more))
            if rows:
                columns = [b.column(0), *zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if f.name != "doc_id" else c for c, f in zip(columns, schema, strict=True)], schema=schema)

    types = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in schema)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, types)
