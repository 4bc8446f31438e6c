"""Neural sentence encoders in the usual export format: ``model.onnx`` beside ``tokenizer.json``.

Executors need the optional packages ``onnxruntime`` and ``tokenizers``.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession

from segmentry.functions.vectors import normalize_rows
from segmentry.operators.bounded import collect_model
from segmentry.operators.encoders import SentenceModel

WINDOW_TOKENS = 256
WINDOWS_PER_RUN = 32


class OnnxSentenceModel:
    """Sentence encoder that mean-pools a model's hidden states and L2-normalizes the result.

    Texts over the maximum sequence length are split into windows and pooled across all of them.
    """

    def __init__(self, model_bytes: bytes, tokenizer_json: str, window_tokens: int):
        import onnxruntime
        import tokenizers

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._network = onnxruntime.InferenceSession(model_bytes, options)
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._room = window_tokens - self._tokenizer.num_special_tokens_to_add(False)

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self._room)
        processed = self._tokenizer.post_process(encoding)
        return [window.ids for window in [processed, *processed.overflowing]]

    def _summed_states(self, windows: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(max(1, *lengths)) < lengths[:, np.newaxis]
        input_ids = np.zeros(mask.shape, np.int64)
        input_ids[mask] = np.concatenate(windows)
        available_inputs = {
            "input_ids": input_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        inputs = {
            spec.name: available_inputs[spec.name]
            for spec in self._network.get_inputs()
        }
        return (self._network.run(None, inputs)[0] * mask[:, :, np.newaxis]).sum(axis=1)

    def __call__(self, texts: list[str]) -> np.ndarray:
        windows_per_text = [self._windows(text) for text in texts]
        windows = [
            window for text_windows in windows_per_text for window in text_windows
        ]
        batch_starts = range(0, len(windows), WINDOWS_PER_RUN)
        sums = [
            self._summed_states(windows[start : start + WINDOWS_PER_RUN])
            for start in batch_starts
        ]
        window_offsets = np.cumsum([0, *map(len, windows_per_text[:-1])])
        return normalize_rows(np.add.reduceat(np.vstack(sums), window_offsets))


def create_model_loader(
    spark: SparkSession, folder: str, window_tokens: int = WINDOW_TOKENS
) -> Callable[[], SentenceModel]:
    """Broadcast the model files in ``folder`` and return a function that loads them in a task."""

    def read_bytes(filename: str) -> bytes:
        file_df = spark.read.load(f"{folder}/{filename}", "binaryFile").select(
            "content"
        )
        return collect_model(file_df, "model weights")["content"][0].as_py()

    model_files = read_bytes("model.onnx"), read_bytes("tokenizer.json").decode()
    broadcast_files = spark.sparkContext.broadcast(model_files)
    return lambda: OnnxSentenceModel(*broadcast_files.value, window_tokens)
