"""Reference GRU using the textbook equations, for validating the optimized implementation."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq

from barlab.sources.tables import table_path


def load_tensors(data_dir: str) -> dict[str, np.ndarray]:
    rows = pq.read_table(table_path(data_dir, "network_weights")).to_pylist()
    return {
        r["tensor"]: np.reshape(r["weights"], (r["n_rows"], r["n_cols"])) for r in rows
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def compute_logits(tensors: dict[str, np.ndarray], samples: list) -> np.ndarray:
    """Return (down, up) logits for inputs of shape (sample, time, feature)."""
    sequence = np.array(samples, dtype=float).transpose(1, 2, 0)
    for layer in ("l1", "l2"):
        w, u, b, c = (np.split(tensors[f"{layer}_{param}"], 3) for param in "wubc")
        h = np.zeros((len(u[0]), len(samples)))
        hidden_states = []
        for x in sequence:
            r = _sigmoid(w[0] @ x + b[0] + u[0] @ h + c[0])
            z = _sigmoid(w[1] @ x + b[1] + u[1] @ h + c[1])
            n = np.tanh(w[2] @ x + b[2] + r * (u[2] @ h + c[2]))
            h = (1 - z) * n + z * h
            hidden_states.append(h)
        sequence = hidden_states
    return (tensors["head_w"] @ sequence[-1] + tensors["head_b"]).T


def mean_cross_entropy(logits: np.ndarray, labels: list[int]) -> float:
    probs = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    return -np.log(probs[np.arange(len(labels)), labels]).mean()
