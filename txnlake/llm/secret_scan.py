"""Find credentials in documents, also where they hide under layers of encoding.

Every text is scanned as it is; then a worklist unwraps it: percent escapes, Unicode and hex
escapes, base64 runs, and zlib or gzip data inside base64.  A base64 run may go on over line ends, and other
characters may stand before or behind the encoded part, so runs are decoded from each of their first four
characters, and every readable stretch counts.  Each new layer is scanned and unwrapped
again until nothing new appears.  A layer seen before at the same place is not taken up twice, so texts
that decode to themselves end.  Escapes nested deeply in each other are resolved in one pass.  Findings keep the
span of the original text they come from.
"""

from __future__ import annotations

import binascii
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import read_table, slices, without

# Secret kinds in reporting order: pattern, the group whose length counts, and its least length.
KINDS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
_ASSIGN = re.compile(KINDS["assign"][0], re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")  # runs are maximal, so a least length may stand in the pattern
_HEX = re.compile(r"[0-9a-f]{32,}")

# Layers at this depth have all escapes resolved at once that stand for ASCII characters; only these can nest.
SETTLED_LEVEL = 4
# An escape for an ASCII character at the end of a text.
_NESTED = re.compile(
    r"(?:%([0-7][0-9A-Fa-f])|\\x([0-7][0-9A-Fa-f])|\\u00([0-7][0-9A-Fa-f])|\\u\{0*([0-7]?[0-9A-Fa-f])\}|\\U000000([0-7][0-9A-Fa-f]))\Z"
)
_ESCAPE_ENDS = frozenset("0123456789ABCDEFabcdef}")

# A compressed layer larger than this is scanned in pieces, which share some bytes with their neighbours.  None ends
# inside an encoded run that is longer than the shared part.
LARGEST_LAYER = 32 << 20
SHARED = 1 << 20

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(
    r"\\u([Dd][89ABab][0-9A-Fa-f]{2})\\u([Dd][C-Fc-f][0-9A-Fa-f]{2})"
    r"|\\u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})"
)
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]+)*")
_STANDARD = str.maketrans("-_", "+/")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
_RUN_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-\r\n"
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
# UTF-8 without control characters.
_READABLE = re.compile(
    rb"(?:[\t-\r -~]++|[\xc2-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|\xed[\x80-\x9f][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}"
    rb"|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}|\xf4[\x80-\x8f][\x80-\xbf]{2})++"
)
# No secret, plain or encoded, is shorter.
_LEAST = 14
_SECRET_START = re.compile(rb"password|passwd|secret|token|api_?key|AKIA", re.IGNORECASE)


@dataclass
class Layer:
    """A text with, for each of its characters, the span of the original text behind it."""

    text: str
    start: np.ndarray | None = None  # None: the original text itself
    end: np.ndarray | None = None

    def span(self, a: int, b: int) -> tuple[int, int]:
        return (a, b) if self.start is None else (int(self.start[a:b].min()), int(self.end[a:b].max()))


def scan(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand openly in ``text``."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def _replaced(layer: Layer, pieces: list[tuple[int, int, str, list[int]]]) -> Layer:
    """``layer`` with spans exchanged: (start, end, new text, source width of each new character)."""
    text, starts, ends, at = [], [], [], 0
    own_start = np.arange(len(layer.text)) if layer.start is None else layer.start
    own_end = own_start + 1 if layer.end is None else layer.end
    for a, b, new, widths in pieces:
        text += [layer.text[at:a], new]
        edges = a + np.concatenate([[0], np.cumsum(widths)]).astype(np.int64)
        starts += [own_start[at:a], own_start[edges[:-1]]]
        ends += [own_end[at:a], own_end[edges[1:] - 1]]
        at = b
    return Layer(
        "".join([*text, layer.text[at:]]), np.concatenate([*starts, own_start[at:]]), np.concatenate([*ends, own_end[at:]])
    )


def _percent_layer(layer: Layer) -> Layer | None:
    pieces = []
    for m in _PERCENT.finditer(layer.text):
        try:
            new = bytes.fromhex(m[0].replace("%", "")).decode()
        except UnicodeDecodeError:
            continue
        pieces.append((*m.span(), new, [3 * len(c.encode()) for c in new]))
    return _replaced(layer, pieces) if pieces else None


def _escape_layer(layer: Layer) -> Layer | None:
    pieces = []
    for m in _ESCAPE.finditer(layer.text):
        if m[1]:
            code = 0x10000 + ((int(m[1], 16) & 0x3FF) << 10) + (int(m[2], 16) & 0x3FF)
        else:
            code = int(m[3] or m[4] or m[5] or m[6], 16)
        if code < 0x110000 and not 0xD800 <= code < 0xE000:
            pieces.append((*m.span(), chr(code), [m.end() - m.start()]))
    return _replaced(layer, pieces) if pieces else None


def _settled_layer(layer: Layer) -> Layer | None:
    """``layer`` with escapes resolved until none for an ASCII character is left, also those that others spell."""
    text: list[str] = []
    first: list[int] = []  # where each character begins in the layer
    for at, character in enumerate(layer.text):
        text.append(character)
        first.append(at)
        while text[-1] in _ESCAPE_ENDS and (m := _NESTED.search("".join(text[-10:]))):
            length = m.end() - m.start()
            text[-length:] = [chr(int(m[m.lastindex], 16))]
            del first[len(text) :]
    if len(text) == len(layer.text):
        return None
    begin = np.array(first)
    end = np.append(begin[1:], len(layer.text))
    if layer.start is None:
        return Layer("".join(text), begin, end)
    return Layer("".join(text), layer.start[begin], layer.end[end - 1])


def _cut(data: bytes | memoryview) -> Iterator[bytes]:
    return (bytes(data[at : at + (1 << 16)]) for at in range(0, len(data), 1 << 16))


def _packed_length(data: memoryview) -> int:
    """How many bytes of ``data`` are one whole zlib or gzip stream; 0 if they only begin like one."""
    engine, used = zlib.decompressobj(wbits=47), 0
    for chunk in _cut(data):
        used += len(chunk)
        out = b"-"
        while (chunk or out) and not engine.eof:  # output can be due when all input is read
            try:
                out = engine.decompress(chunk, 1 << 20)
            except zlib.error:
                return 0
            chunk = engine.unconsumed_tail
        if engine.eof:
            return used - len(engine.unused_data)
    return 0


def _inflated(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """zlib or gzip data decompressed bit by bit, as far as it goes."""
    engine = zlib.decompressobj(wbits=47)
    for chunk in chunks:
        out = b"-"
        while (chunk or out) and not engine.eof:
            try:
                out = engine.decompress(chunk, 1 << 20)
            except zlib.error:
                return
            if out:
                yield out
            chunk = engine.unconsumed_tail
        if engine.eof:
            return


def _taken(chunks: Iterator[bytes], size: int) -> bytes:
    """The next ``size`` bytes or a little more; fewer at the end."""
    parts, held = [], 0
    for chunk in chunks:
        parts.append(chunk)
        held += len(chunk)
        if held >= size:
            break
    return b"".join(parts)


def _contents(data: memoryview) -> Iterator[bytes]:
    """The content of compressed data without any layers of compression, in pieces of about ``LARGEST_LAYER`` bytes.

    Data that unpacks to itself ends."""
    seen = set()
    chunks = _inflated(_cut(data))
    while True:
        head = _taken(chunks, LARGEST_LAYER)
        large = len(head) >= LARGEST_LAYER
        digest = hashlib.sha256(head).digest()
        if digest in seen or not _PACKED.match(head) or not (large or _packed_length(memoryview(head))):
            break
        seen.add(digest)
        chunks = _inflated(chain(_cut(head), chunks) if large else _cut(head))
    while head:
        while len(head) - len(head.rstrip(_RUN_BYTES)) > SHARED and (more := _taken(chunks, LARGEST_LAYER)):
            head += more
        yield head
        more = _taken(chunks, LARGEST_LAYER)
        head = more and head[-SHARED:] + more


def _stretches(data: bytes) -> Iterator[tuple[int, int]]:
    return (m.span() for m in _READABLE.finditer(data) if m.end() - m.start() >= _LEAST)


def _runs(text: str) -> Iterator[tuple[bytes, np.ndarray, list[int]]]:
    """Base64 runs without their line ends: the characters, their places in ``text``, and where new lines begin.

    A line that begins with a secret of its own starts a new run, so that lists of encoded secrets stay apart."""
    for m in _BASE64.finditer(text):
        lines: list[list[tuple[int, int]]] = []
        for line in _LINE.finditer(text, *m.span()):
            start = line[0][:12].translate(_STANDARD).encode()
            if not lines or _SECRET_START.match(binascii.a2b_base64(start[: len(start) // 4 * 4])):
                lines.append([])
            lines[-1].append(line.span())
        for some in lines:
            run = "".join([text[a:b] for a, b in some]).translate(_STANDARD).encode()
            places = np.concatenate([np.arange(a, b) for a, b in some])
            yield run, places, np.cumsum([b - a for a, b in some])[:-1].tolist()

def _base64_layers(layer: Layer) -> Iterator[tuple[Layer, bool]]:
    """Decoded layers, and whether each is a piece of a large one."""
    for run, places, breaks in _runs(layer.text):
        packed: list[tuple[int, int]] = []  # characters of the run that hold compressed data
        views = []
        for skip in range(4):
            body = run[skip:]
            body = body[: len(body) - (len(body) % 4 == 1)]
            data = binascii.a2b_base64(body + b"=" * (-len(body) % 4))
            views.append(data)
            upto = 0
            for m in _PACKED.finditer(data):
                if m.start() < upto or not (length := _packed_length(memoryview(data)[m.start() :])):
                    continue
                upto = m.start() + length
                packed.append((skip + 8 * m.start() // 6, skip + (8 * upto - 1) // 6 + 1))
                begin, end = layer.span(int(places[packed[-1][0]]), int(places[packed[-1][1] - 1]) + 1)
                for piece in _contents(memoryview(data)[m.start() : upto]):
                    text = "\0".join([piece[a:b].decode() for a, b in _stretches(piece)])
                    if text:
                        spans = (np.broadcast_to(np.int64(x), len(text)) for x in (begin, end))
                        yield Layer(text, *spans), len(piece) >= LARGEST_LAYER
        for skip, data in enumerate(views):
            # Six bits a character: byte i lies in characters 8i // 6 to (8i + 7) // 6.
            edges = [(b - skip) * 6 // 8 for b in breaks]
            for a, b in _stretches(data):
                if b < len(data) and edges:  # a line that is not readable to its end does not belong to the text
                    b = max((e for e in edges if a < e <= b), default=b)
                if any(c <= skip + 8 * a // 6 and skip + (8 * b - 1) // 6 < d for c, d in packed):
                    continue
                text = data[a:b].decode(errors="ignore")
                last = a + np.cumsum([len(c.encode()) for c in text])
                before = np.concatenate([[a], last[:-1]])
                first, final = places[skip + 8 * before // 6], places[skip + (8 * last - 1) // 6]
                if layer.start is None:
                    yield Layer(text, first, final + 1), False
                else:
                    yield Layer(text, layer.start[first], layer.end[final]), False


def _search(top: Layer, level: int, found: dict[tuple[str, int, int], int]) -> None:
    """Add the secrets of a layer and of all that it holds to ``found``, with the lowest level of each."""
    worklist, seen = deque([(top, level)]), {(top.text, *top.span(0, len(top.text)))} if top.text else set()
    while worklist:
        layer, depth = worklist.popleft()
        for kind, a, b in scan(layer.text):
            key = (kind, *layer.span(a, b))
            found[key] = min(depth, found.get(key, depth))
        escaped = "%" in layer.text or "\\" in layer.text
        settled = _settled_layer(layer) if escaped and depth >= SETTLED_LEVEL else None
        inner = [(settled, False)] if settled else []
        inner += [(_percent_layer(layer), False)] if "%" in layer.text and not settled else []
        inner += [(_escape_layer(layer), False)] if "\\" in layer.text and not settled else []
        for new, large in chain(inner, _base64_layers(layer)):
            if large:  # searched at once, so that one piece is held at a time
                _search(new, depth + 1, found)
            elif new and new.text and (key := (new.text, *new.span(0, len(new.text)))) not in seen:
                seen.add(key)
                worklist.append((new, depth + 1))


def find_secrets(text: str) -> list[tuple[str, int, int, int]]:
    """All secrets of ``text`` as (kind, start, end, layer), sorted by start, kind and end.

    Layer 0 is the text itself; deeper ones count the decodings.  Spans are code points of ``text``,
    end exclusive.  A span found in several layers is reported once, with the lowest."""
    found: dict[tuple[str, int, int], int] = {}
    _search(Layer(text), 0, found)
    order = {kind: i for i, kind in enumerate(KINDS)}
    return sorted(((*key, depth) for key, depth in found.items()), key=lambda s: (s[1], order[s[0]], s[2]))


def secrets_in(text: Column) -> Column:
    """The secrets of a text column: array of (kind, start, end, layer); empty for NULL."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, layer: int>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = [find_secrets(t) for _, some in slices(texts) for t in some]
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
        columns = list(zip(*[s for r in rows for s in r])) or [[], [], [], []]
        kinds = [pa.array(columns[0], pa.string()), *[pa.array(c, pa.int32()) for c in columns[1:]]]
        spans = pa.StructArray.from_arrays(kinds, names=["kind", "start", "end", "layer"])
        return pa.ListArray.from_arrays(pa.array(offsets), spans)

    return found(text)


def find(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``secrets``: array of (kind, start, end, layer), empty where the text is
    NULL, empty or clean.  Every row is judged on its own, so repeated rows give repeated results; a
    column already named ``secrets`` is replaced."""
    return without(docs, "secrets").withColumn("secrets", secrets_in(F.col("text")))


def redact(docs: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every secret in ``text`` exchanged for ``mark`` (overlapping spans once).

    Columns stay as they are, but ``n_chars`` follows the text if there is one.  Clean and NULL texts
    do not change."""

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            text = value.as_py()
            parts, at = [], 0
            for _, a, b, _ in find_secrets(text) if text else []:
                if a >= at:
                    parts += [text[at:a], mark]
                at = max(at, b)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pa.array(out, pa.string())

    columns = docs.columns
    done = docs.withColumn("text", cleaned(F.col("text")))
    if "n_chars" in columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done.select(*[F.col(f"`{c}`") for c in columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per kind and a digest of those that stand openly, and the
    spans of all, hidden ones included."""
    docs = find(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s.layer == 0)

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return docs.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
