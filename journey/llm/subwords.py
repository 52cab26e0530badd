"""Subword encoding with the place of every piece in the original text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

SPACE = "▁".encode()
_BYTE, _CONTROL, _UNKNOWN = 6, 3, 2


class CharacterMap:
    """The character map compiled into a model: a double-array trie of prefixes, then their replacements.

    The blob starts with the trie's size in bytes. A unit of the trie holds a label in its low byte, a flag for
    a value below it in bit 8 and the distance to its children above; the value is the place of a replacement.
    An empty blob maps every character to itself.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.replacements = blob[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``text[at:]``."""
        if not self.units:
            return None
        step = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        found, node = None, step(self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= step(unit)
            if unit >> 8 & 1:
                value = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[value : self.replacements.index(b"\0", value)]
        return found


class Encoder:
    """Encodes with a model file and projects the pieces to byte spans of the text as it was given."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.spec = proto.normalizer_spec
        self.map = CharacterMap(self.spec.precompiled_charsmap)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        length = lambda p: 1 if p.type == _BYTE else 0 if p.type == _CONTROL else -1 if p.type == _UNKNOWN else len(p.piece.encode())
        self.lengths = np.array([length(p) for p in proto.pieces], np.int64)

    def normalised(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text as the model sees it, and for each of its bytes the source byte it comes from.

        The last entry of the alignment is where the source ends.
        """
        if not self.map.units and not self.spec.remove_extra_whitespaces:
            source, places = text, np.arange(len(text) + 1)
        else:
            source, places = self._mapped(text)
        if self.spec.add_dummy_prefix and source:
            source, places = b" " + source, np.concatenate([places[:1], places])
        if not self.spec.escape_whitespaces:
            return source, places
        raw = np.frombuffer(source, np.uint8)
        return source.replace(b" ", SPACE), np.repeat(places, np.append(np.where(raw == 32, len(SPACE), 1), 1))

    def _mapped(self, text: bytes) -> tuple[bytes, np.ndarray]:
        out, places, at = bytearray(), [], 0
        trim = self.spec.remove_extra_whitespaces
        while at < len(text):
            width = 1 + sum(text[at] >= lead for lead in (0xC0, 0xE0, 0xF0))
            size, new = self.map.longest(text, at) or (width, text[at : at + width])
            if trim and (not out or out[-1] == 32):
                new = new.lstrip(b" ")
            out += new
            places += [at] * len(new)
            at += size
        end = len(out.rstrip(b" ")) if trim else len(out)
        return bytes(out[:end]), np.array([*places[:end], places[end] if end < len(places) else len(text)])

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, str]:
        """Piece ids with an end id, the source byte where each piece begins and at last the end, the decoded text."""
        ids = self.processor.encode(text.decode(), add_bos=False, add_eos=True)
        decoded, ids = self.processor.decode(ids), np.array(ids, np.int32)
        normal, places = self.normalised(text)
        lengths = self.lengths[ids]
        if (lengths < 0).any():
            # A run of unknown characters is one piece, as long as what the known pieces leave over.
            lengths = self._unknown(normal, ids, lengths)
        return ids, places[np.concatenate([[0], np.cumsum(lengths)])].astype(np.int32), decoded

    def _unknown(self, normal: bytes, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        at, lengths = 0, lengths.copy()
        for k in np.arange(len(ids)):
            if lengths[k] < 0:
                following = self.processor.id_to_piece(int(ids[k + 1])).encode() if lengths[k + 1] > 0 else b""
                end = normal.find(following, at + 1) if following else len(normal)
                lengths[k] = end - at
            at += int(lengths[k])
        return lengths


def encode_subwords(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, begins, decoded``: the piece ids of each text with an end id, and the text decoded again.

    Piece ``k`` covers the source bytes from ``begins[k]`` to ``begins[k + 1]``; the end id covers none. A space
    that the model puts in front of a text belongs to its first piece. A character that is cut into several
    pieces of one byte each is shared out byte by byte.

    The model file is read once and sent to the tasks; its size doesn't depend on the data. Null counts as
    empty, an empty text has the end id alone. Rows stay as they come; other columns are not read.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [encoder.encode(t.as_py() or b"") for t in part.column(1)]
                lists = [
                    pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), np.concatenate(arrays))
                    for arrays in ([f[0] for f in found], [f[1] for f in found])
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), *lists, pa.array([f[2] for f in found], pa.string())], ["doc_id", "ids", "begins", "decoded"])

    kept = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary"))
    return kept.mapInArrow(run, "doc_id long, ids array<int>, begins array<int>, decoded string")
