"""Improved consistent weighted sampling (Ioffe, ICDM 2010).

Two weighted sets produce the same sample with probability equal to their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximums.
"""

import numpy as np

from moodwire.llm.words import mix64

# Keep batches small enough to fit in the CPU cache.
_ELEMENTS_PER_BATCH = 256
# Two Gamma(2, 1) variables need two uniform variates each, and the offset needs one.
_UNIFORMS_PER_SAMPLE = 5
_UNIFORM_SCALE = np.float32(2.0**-31)


class WeightedSampler:
    """Draws `num_samples` samples from a weighted set.

    Random numbers come from a multiply-shift hash of each (element, sample) pair, so they are
    deterministic across tasks and require no per-element state.
    """

    def __init__(self, num_samples: int, seed: int = 0) -> None:
        keys = mix64(
            np.arange(1, _UNIFORMS_PER_SAMPLE * (num_samples + 1) + 1, dtype=np.uint64)
            + (seed << 32)
        )
        self._salts = keys[:_UNIFORMS_PER_SAMPLE, None]
        self._factors = (keys[_UNIFORMS_PER_SAMPLE:].astype(np.int32) | 1).reshape(
            _UNIFORMS_PER_SAMPLE, num_samples, 1
        )
        self._samples = np.arange(num_samples)

    def draw(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of each sampled (element, weight level) pair. Weights must be positive."""
        seeds = (mix64(elements ^ self._salts).astype(np.int32) | 1)[:, None, :]
        log_weights = np.log(weights, dtype=np.float32)
        min_log_a = np.full(len(self._samples), np.inf, np.float32)
        samples = np.zeros(len(self._samples), np.uint64)
        for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
            batch = slice(start, start + _ELEMENTS_PER_BATCH)
            # Uniform between -1 and 1; a product of odd numbers is never 0.
            uniform = (self._factors * seeds[:, :, batch]).astype(np.float32)
            uniform *= _UNIFORM_SCALE
            r, c = -np.log(np.abs(uniform[:2] * uniform[2:4]))
            beta = np.abs(uniform[4])
            level = np.floor(log_weights[batch] / r + beta)
            log_a = np.log(c) - r * (level - beta + 1)

            min_idx = log_a.argmin(axis=1)
            batch_min = log_a[self._samples, min_idx]
            candidates = elements[start + min_idx] + level[
                self._samples, min_idx
            ].astype(int).view(np.uint64)
            samples = np.where(batch_min < min_log_a, candidates, samples)
            min_log_a = np.minimum(batch_min, min_log_a)
        return mix64(samples ^ mix64(self._samples.view(np.uint64)))
