"""Test the ONNX encoder with a synthetic model that only performs an embedding lookup."""

import numpy as np
import pytest

from segmentry.plans.text import jobs
from tests import samples

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

TOKENS = ["[UNK]", "[CLS]", "red", "green", "blue"]
HIDDEN_STATES = np.eye(len(TOKENS), dtype=np.float32)


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_protobuf_message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs as protobuf to avoid depending on an ONNX writer."""
    return b"".join(
        (
            encode_varint(field_number << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number << 3 | 2)
            + encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def build_lookup_model() -> bytes:
    def encode_value_info(name: bytes, element_type: int) -> bytes:
        return encode_protobuf_message(
            (1, name),
            (
                2,
                encode_protobuf_message(
                    (1, encode_protobuf_message((1, element_type)))
                ),
            ),
        )

    float32, int64, vocab_size = 1, 7, len(TOKENS)
    graph = encode_protobuf_message(
        (
            1,
            encode_protobuf_message(
                (1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
            ),
        ),
        (2, b"lookup"),
        (
            5,
            encode_protobuf_message(
                (1, vocab_size),
                (1, vocab_size),
                (2, float32),
                (8, b"table"),
                (9, HIDDEN_STATES.tobytes()),
            ),
        ),
        (11, encode_value_info(b"input_ids", int64)),
        (11, encode_value_info(b"attention_mask", int64)),
        (12, encode_value_info(b"states", float32)),
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
    )


def test_pooling_includes_all_token_windows_and_excludes_padding(spark, tmp_path):
    vocabulary = {token: token_id for token_id, token in enumerate(TOKENS)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        single="[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.enable_truncation(8)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_lookup_model())
    texts = {
        "short": "red mauve",
        "long": "green " * (255 * 40) + "blue",
        "blank": " ",
        "no": None,
    }
    plots = [(gti, None, "en", text) for gti, text in texts.items()]
    data_dir = samples.write(tmp_path / "data", {"title_plots": plots})

    result_df = jobs.pretrained_sentence_embeddings(spark, data_dir, str(tmp_path))
    token_counts = {
        "short": np.array([1, 1, 1, 0, 0]),
        "long": np.array([0, 41, 0, 255 * 40, 1]),
    }
    expected = {
        gti: pytest.approx(n / np.linalg.norm(n)) for gti, n in token_counts.items()
    }
    assert dict(result_df.collect()) == expected | {"blank": None, "no": None}
