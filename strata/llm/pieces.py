"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it came from.

A text is normalised by the model's compiled character map: at each position
the longest matching prefix is replaced, and every byte of the result records
where its source begins and ends. Pieces are laid over the normalised bytes and
projected back. Texts are encoded in units that begin at a space; no piece of
the vocabulary holds a space after another character, so merges never cross a
unit's border and each distinct unit is encoded once per task.
"""

from __future__ import annotations

import re
import struct
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.batches import with_fields

SPACE = "▁"
_UNIT = re.compile(" +[^ ]*")
_CACHED_UNITS = 400_000
_ROWS = 256


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 prefixes, then the zero-ended replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = blob[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix of `text[at:]` and its replacement."""
        found, node = None, 0
        if not self.units:
            return None
        node = self._child(self.units[0], 0)
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node = self._child(unit, node)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, start = found
        return length, self.replacements[start : self.replacements.index(0, start)]

    @staticmethod
    def _child(unit: int, node: int) -> int:
        return node ^ (unit >> 10) << ((unit & 1 << 9) >> 6)

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The mapped text, and for each of its bytes the first and the end position of its source."""
        if not self.units:
            at = np.arange(len(text))
            return text, at, at + 1
        out, first, last, at = bytearray(), [], [], 0
        while at < len(text):
            lead = text[at]
            length = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            length, new = self.longest(text, at) or (length, text[at : at + length])
            kept = new == text[at : at + length]
            out += new
            first += range(at, at + length) if kept else [at] * len(new)
            last += range(at + 1, at + length + 1) if kept else [at + length] * len(new)
            at += length
        return bytes(out), np.array(first, np.int64), np.array(last, np.int64)


class Encoder:
    """Encodes texts exactly as the sentencepiece library does with the same model, and adds byte spans."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(self.library.serialized_model_proto())
        rules = spec.normalizer_spec
        inner_space = any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in spec.pieces)
        if rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not spec.trainer_spec.byte_fallback or inner_space:
            raise ValueError("the model must keep white space, add a leading space, fall back to bytes and have no inner spaces")
        self.characters = CharacterMap(rules.precompiled_charsmap)
        # Bytes of the normalised text under each piece; types 2 and 3 are unknown and control, 6 is a single byte.
        self.sizes = np.array([1 if p.type == 6 else 0 if p.type in (2, 3) else len(p.piece.encode()) for p in spec.pieces])
        self._forget()

    def _forget(self) -> None:
        self.units: dict[str, int] = {}
        self.first = np.zeros(1, np.int64)  # of each unit's ids in the arrays below
        self.bytes = np.zeros(0, np.int64)
        self.ids = self.begin = self.end = np.zeros(0, np.int32)

    def _learn(self, units: list[str]) -> None:
        """Encode new units, each beginning with a space, and keep their ids and spans."""
        space = [self.library.piece_to_id(SPACE)]
        encoded = [ids or space for ids in self.library.encode([u[1:] for u in units], num_threads=1)]
        texts = [u.encode() for u in units]
        counts = np.array([len(ids) for ids in encoded])
        lengths = np.array([len(t) for t in texts])
        if self.characters.units:
            mapped = [self.characters.normalize(t) for t in texts]
            shift = np.repeat(np.cumsum(lengths) - lengths, [len(m[0]) for m in mapped])
            text = b"".join(m[0] for m in mapped)
            first, last = (np.concatenate([m[k] for m in mapped]) + shift for k in (1, 2))
        else:
            text, first = b"".join(texts), np.arange(lengths.sum())
            last = first + 1
        # The library writes a space as a character of three bytes.
        source = np.repeat(np.arange(len(text)), np.where(np.frombuffer(text, np.uint8) == 32, 3, 1))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32, counts.sum())
        ends = np.cumsum(self.sizes[ids])
        unit_start = np.repeat(np.cumsum(lengths) - lengths, counts)
        self.units.update(zip(units, range(len(self.units), len(self.units) + len(units))))
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
        self.bytes = np.concatenate([self.bytes, lengths])
        self.ids = np.concatenate([self.ids, ids])
        self.begin = np.concatenate([self.begin, (first[source[ends - self.sizes[ids]]] - unit_start).astype(np.int32)])
        self.end = np.concatenate([self.end, (last[source[ends - 1]] - unit_start).astype(np.int32)])

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text, its ids and the first and end byte of each; the added leading space has no byte of its own."""
        # The library reads the character that stands for a space as a space.
        split = [_UNIT.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.units) > _CACHED_UNITS:
            self._forget()
        new = set(chain.from_iterable(split)).difference(self.units)
        if new:
            self._learn(list(new))
        rows = []
        for text, units in zip(texts, split):
            unit = np.fromiter(map(self.units.__getitem__, units), np.int64, len(units))
            counts = self.first[unit + 1] - self.first[unit]
            before = np.cumsum(counts) - counts
            at = np.repeat(self.first[unit] - before, counts) + np.arange(counts.sum())
            shift = np.repeat(np.cumsum(self.bytes[unit]) - self.bytes[unit] - 1, counts)
            begin, end = np.maximum(self.begin[at] + shift, 0), np.maximum(self.end[at] + shift, 0)
            if SPACE in text:
                position = _positions(text)
                begin, end = position[begin], position[end]
            rows.append((self.ids[at], begin, end))
        return rows


def _positions(text: str) -> np.ndarray:
    """Byte position in `text` of every byte of the same text with plain spaces for the space character."""
    source = text.encode()
    at = np.array([m.start() for m in re.finditer(SPACE.encode(), source)])
    width = np.ones(len(source) - 2 * len(at), np.int64)
    width[at - 2 * np.arange(len(at))] = 3
    return np.concatenate([[0], np.cumsum(width)])


def encode_documents(documents: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add `ids`, `starts`, `ends` (byte spans) and `decoded` to every document; a null text is empty.

    Existing columns of these names are replaced. `decoded` is the library's
    decoding of all ids at once. The model is read here and sent to the tasks, so
    its file need not exist on the executors.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    out = ["ids", "starts", "ends", "decoded"]
    kept = documents.drop(*out)
    schema = with_fields(kept, "ids array<int>, starts array<int>, ends array<int>, decoded string")

    def run(batches):
        encoder = Encoder(model)
        for batch in batches:
            for low in range(0, batch.num_rows, _ROWS):
                part = batch.slice(low, _ROWS)
                rows = encoder.encode([t or "" for t in part.column(text).to_pylist()])
                sizes = np.concatenate([[0], np.cumsum([len(r[0]) for r in rows])]).astype(np.int32)
                flat = [np.concatenate([r[k] for r in rows]).astype(np.int32) for k in range(3)]
                lists = [pa.ListArray.from_arrays(pa.array(sizes), pa.array(v)) for v in flat]
                decoded = pa.array([encoder.library.decode(r[0].tolist()) if len(r[0]) else "" for r in rows], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, *lists, decoded], [*part.schema.names, *out])

    return kept.mapInArrow(run, schema)
