"""Minimal ONNX sentence embedding model for tests that maps each word to a one-hot vector."""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_field(field_number: int, value: int | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(8 * field_number) + _encode_varint(value)
    return _encode_varint(8 * field_number + 2) + _encode_varint(len(value)) + value


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    return b"".join(
        _encode_field(field_number, value) for field_number, value in fields
    )


def _encode_tensor_value_info(name: bytes, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def write_tiny_model(model_dir: Path, vocab: list[str]) -> None:
    """Write ``tokenizer.json`` and a ``model.onnx`` that looks each token up in an identity matrix."""
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: token_id for token_id, word in enumerate(vocab)}, vocab[0]
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    vocab_size = len(vocab)
    embeddings = _encode_message(
        (1, vocab_size),
        (1, vocab_size),
        (2, _FLOAT),
        (8, b"axes"),
        (9, np.eye(vocab_size, dtype="<f4").tobytes()),
    )
    gather_node = _encode_message(
        (1, b"axes"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    io_fields = (11, _encode_tensor_value_info(b"input_ids", _INT64)), (
        12,
        _encode_tensor_value_info(b"states", _FLOAT),
    )
    graph = _encode_message((1, gather_node), (2, b"tiny"), (5, embeddings), *io_fields)
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )
