"""Minimal ONNX models for tests, serialized directly in the protobuf wire format."""

import numpy as np

FLOAT, INT64 = 1, 7


def build_onnx_model(
    nodes: list[tuple[str, list[str], str]],
    weights: dict[str, np.ndarray],
    inputs: dict[str, int],
) -> bytes:
    """Build a serialized model from ``(operator, inputs, output)`` nodes. The last node produces the model's float output."""

    def encode_value_info(name: str, data_type: int) -> bytes:
        return _encode_field(1, name) + _encode_field(
            2, _encode_field(1, _encode_field(1, data_type))
        )

    graph = _encode_field(2, "toy") + _encode_field(
        12, encode_value_info(nodes[-1][2], FLOAT)
    )
    for op_type, input_names, output_name in nodes:
        graph += _encode_field(
            1,
            b"".join(_encode_field(1, name) for name in input_names)
            + _encode_field(2, output_name)
            + _encode_field(4, op_type),
        )
    for name, values in weights.items():
        data_type = INT64 if values.dtype == np.int64 else FLOAT
        raw_data = values.astype("<i8" if data_type == INT64 else "<f4").tobytes()
        shape = b"".join(_encode_field(1, size) for size in values.shape)
        graph += _encode_field(
            5,
            shape
            + _encode_field(2, data_type)
            + _encode_field(8, name)
            + _encode_field(9, raw_data),
        )
    graph += b"".join(
        _encode_field(11, encode_value_info(name, data_type))
        for name, data_type in inputs.items()
    )
    return (
        _encode_field(1, 8)
        + _encode_field(8, _encode_field(2, 13))
        + _encode_field(7, graph)
    )


def _encode_field(field_number: int, value: int | str | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    data = value.encode() if isinstance(value, str) else value
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
