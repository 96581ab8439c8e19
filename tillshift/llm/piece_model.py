"""SentencePiece encoding with source byte offsets, derived from the model's normalizer and piece lengths."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BPE = 3, 24, 2
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
# Appending this normalizer message to a model disables the character map, dummy prefix and whitespace collapsing.
_NORMALIZER_OFF = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_SPACE, _SPACE_MARK = ord(" "), "\u2581"


class CharacterMap:
    """A precompiled character map: a double-array trie of UTF-8 strings, followed by their replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(
            np.int64
        )
        self._replacements = compiled[4 + trie_bytes :]

    def longest_matches(self, data: np.ndarray) -> dict[int, tuple[int, bytes]]:
        """Map each start offset to the (end, replacement) of its longest match, using a vectorized trie traversal."""
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._children(self._units[0]))
        matches, depth = {}, 0
        while len(starts):
            in_bounds = starts + depth < len(data)
            starts, labels = starts[in_bounds], data[starts[in_bounds] + depth]
            nodes = nodes[in_bounds] ^ labels
            has_transition = self._units[nodes] & 0x800000FF == labels
            starts = starts[has_transition]
            units = self._units[nodes[has_transition]]
            nodes = nodes[has_transition] ^ self._children(units)
            depth = depth + 1
            has_leaf = units & 0x100 != 0
            for start, pos in zip(
                starts[has_leaf].tolist(),
                (self._units[nodes[has_leaf]] & 0x7FFFFFFF).tolist(),
            ):
                matches[start] = (
                    start + depth,
                    self._replacements[pos : self._replacements.index(0, pos)],
                )
        return matches

    @staticmethod
    def _children(units: np.ndarray) -> np.ndarray:
        return units >> 10 << ((units & 0x200) >> 6)


class Normalizer:
    """Applies a model's text normalization and tracks the source offset of each output byte."""

    def __init__(
        self,
        character_map: bytes,
        dummy_prefix: bool,
        squeeze_spaces: bool,
        user_symbols: list[bytes] = (),
    ):
        self._map = CharacterMap(character_map) if character_map else None
        self._dummy_prefix = dummy_prefix
        self._squeeze_spaces = squeeze_spaces
        symbol_pattern = b"|".join(
            map(re.escape, sorted(user_symbols, key=len, reverse=True))
        )
        self._protected = (
            re.compile(b"(?=(%b))" % symbol_pattern) if user_symbols else None
        )

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return normalized UTF-8 with unescaped spaces, and the source offset of each byte plus the end offset."""
        matches, content_start = self._matches(text), 0
        while self._squeeze_spaces:
            end, replacement = matches.get(
                content_start,
                (content_start + 1, text[content_start : content_start + 1]),
            )
            if replacement != b" ":
                break
            content_start = end
        text, offsets = _apply_normalization_rules(text, matches)
        if self._squeeze_spaces:
            is_space = np.frombuffer(b" " + text + b".", np.uint8) == _SPACE
            text, offsets = (
                re.sub(b" +", b" ", text).lstrip(b" "),
                offsets[~(is_space[1:] & is_space[:-1])],
            )
        # SentencePiece escapes spaces as this marker, so a literal marker is indistinguishable from a space.
        marker = _SPACE_MARK.encode()
        if marker in text:
            continuation_indices = [
                match.start() + i for match in re.finditer(marker, text) for i in (1, 2)
            ]
            text, offsets = text.replace(marker, b" "), np.delete(
                offsets, continuation_indices
            )
        if self._dummy_prefix and offsets[-1] > 0:
            text, offsets = b" " + text, np.concatenate(
                [[content_start], offsets], dtype=np.int32
            )
        if self._squeeze_spaces:
            text = text.rstrip(b" ")
        return text, offsets[: len(text) + 1]

    def _matches(self, text: bytes) -> dict[int, tuple[int, bytes]]:
        """Return the matching rule at each offset. User-defined symbols override the map and are left unchanged."""
        matches = (
            self._map.longest_matches(np.frombuffer(text, np.uint8))
            if self._map
            else {}
        )
        if self._protected:
            matches |= {
                match.start(): (match.end(1), match[1])
                for match in self._protected.finditer(text)
            }
        return matches


class SentencePieceModel:
    """Encodes text to the same ids as the sentencepiece library, along with each piece's source span."""

    def __init__(self, serialized: bytes):
        fields = list(_iter_protobuf_fields(serialized))
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value for field_num, value in fields if field_num == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        self.processor = SentencePieceProcessor(model_proto=serialized)
        has_space_piece = not self.processor.is_unknown(
            self.processor.piece_to_id(_SPACE_MARK)
        )
        if (
            trainer_spec.get(_SPACE_AS_SUFFIX)
            or not normalizer_spec.get(_ESCAPE_SPACES, True)
            or not has_space_piece
        ):
            raise ValueError(
                "The model must mark spaces at the start of pieces, and have a piece for a lone space."
            )
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_num, value in fields
            if field_num == _PIECES
        ]
        self.normalize = Normalizer(
            normalizer_spec.get(_CHARACTER_MAP, b""),
            normalizer_spec.get(_DUMMY_PREFIX, True),
            normalizer_spec.get(_SQUEEZE_SPACES, True),
            [
                piece[_PIECE_TEXT]
                for piece in pieces
                if piece.get(_PIECE_TYPE) == _USER_DEFINED
            ],
        )
        self._segmenter = SentencePieceProcessor(
            model_proto=serialized + _NORMALIZER_OFF
        )
        piece_texts = [
            piece[_PIECE_TEXT].replace(_SPACE_MARK.encode(), b" ") for piece in pieces
        ]
        widths = [
            1 if self.processor.is_byte(piece_id) else len(text)
            for piece_id, text in enumerate(piece_texts)
        ]
        self._widths = np.array(widths, np.int32)
        self._by_words = trainer_spec.get(_MODEL_TYPE) == _BPE and not any(
            b" " in text.lstrip(b" ") for text in piece_texts
        )

    def encode(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (ids, offsets) for each UTF-8 text, where piece i maps to `text[offsets[i]:offsets[i + 1]]`.

        If one character or rule produces multiple pieces, the last piece gets the span and the others get empty spans.
        """
        normalized, offset_maps = zip(*map(self.normalize, texts))
        text_starts = np.cumsum([0, *map(len, normalized)])
        ids, widths = self._segment(b"".join(normalized), text_starts)
        piece_starts = np.concatenate([[0], np.cumsum(widths)])
        first_indices = np.searchsorted(piece_starts, text_starts)
        return [
            (ids[first:end], offsets[piece_starts[first : end + 1] - start])
            for first, end, start, offsets in zip(
                first_indices, first_indices[1:], text_starts, offset_maps
            )
        ]

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """Decode piece ids to text."""
        return self.processor.decode(ids) if len(ids) else ""

    def _segment(
        self, joined: bytes, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all piece ids and byte widths. If merges cannot cross words, each distinct word is encoded once."""
        is_boundary = np.zeros(len(joined) + 1, bool)
        if self._by_words:
            is_space = np.frombuffer(joined, np.uint8) == _SPACE
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
        parts = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        distinct_parts = parts.dictionary.to_pylist()
        ids = pa.array(
            self._segmenter.encode(distinct_parts, num_threads=1), pa.list_(pa.int32())
        )
        flat_ids = ids.values.to_numpy()
        widths = self._widths[flat_ids]
        if (flat_ids == self.processor.unk_id()).any():
            # An unknown piece's width is the byte length of the text it replaces.
            pieces = self._segmenter.encode(
                [part.decode() for part in distinct_parts], out_type=str, num_threads=1
            )
            widths = np.array(
                [
                    len(piece.replace(_SPACE_MARK, " ").encode())
                    for row in pieces
                    for piece in row
                ]
            )
        indices = (
            pa.ListArray.from_arrays(ids.offsets, np.arange(len(flat_ids)))
            .take(parts.indices)
            .values.to_numpy()
        )
        return flat_ids[indices], widths[indices]


def _apply_normalization_rules(
    text: bytes, matches: dict[int, tuple[int, bytes]]
) -> tuple[bytes, np.ndarray]:
    """Apply leftmost-longest replacements, copying unmatched characters. Return the text and its source offsets."""
    offsets = np.arange(len(text) + 1, dtype=np.int32)
    continuation_indices = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    for _ in range(3):
        offsets[continuation_indices] = offsets[continuation_indices - 1]
    text_parts, offset_parts, cursor = [], [], 0
    for start, (end, replacement) in sorted(matches.items()):
        if start >= cursor:
            text_parts += text[cursor:start], replacement
            offset_parts += offsets[cursor:start], np.full(
                len(replacement), start, np.int32
            )
            cursor = end
    return b"".join([*text_parts, text[cursor:]]), np.concatenate(
        [*offset_parts, offsets[cursor:]]
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, raw value) for each field in a serialized protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        wire_type = tag & 7
        value, pos = (
            _read_varint(message, pos)
            if wire_type in (0, 2)
            else (8 if wire_type == 1 else 4, pos)
        )
        if wire_type != 0:
            value, pos = message[pos : pos + value], pos + value
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
