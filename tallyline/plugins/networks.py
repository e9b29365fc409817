"""ONNX Runtime inference for pretrained neural networks inside Spark tasks."""

import os

import numpy as np


class OnnxNetwork:
    """Lazily loaded ONNX model. Only the path is serialized; each task loads the model on first use."""

    def __init__(self, path: str):
        self._path = path
        self._session = None

    def __getstate__(self) -> dict:
        return {"_path": self._path, "_session": None}

    def run(self, *inputs: np.ndarray) -> np.ndarray:
        """Run inference and return the first output. ``inputs`` must follow the model's declared input order."""
        if self._session is None:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            # Spark sets this variable to the number of cores that a task may use.
            options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", "1"))
            self._session = onnxruntime.InferenceSession(
                self._path, options, onnxruntime.get_available_providers()
            )
        input_names = (model_input.name for model_input in self._session.get_inputs())
        return self._session.run(None, dict(zip(input_names, inputs, strict=True)))[0]
