"""Telling whether two clips hold the same recording: marks of their spectra, and correlation."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW = 4096
PEAKS = 6
NEIGHBOURS = 8          # a peak is the loudest of this many frequencies on either side
LOWEST = 4              # frequencies below this one (about 20 Hz) carry hum and offsets
BLOCK = 256             # frames transformed at a time
FINE = 16               # steps between two frequencies in which the place of a peak is told
FINE_BITS = 5


def _steps_off(loud: np.ndarray, peaks: np.ndarray) -> np.ndarray:
    """How far each peak lies above the frequency half a step below it, in steps of 1 / FINE, by a parabola through its neighbours."""
    frame = np.arange(len(peaks))[:, None]
    below, top, above = (np.log(loud[frame, np.clip(peaks + by, 0, loud.shape[1] - 1)] + 1e-9) for by in (-1, 0, 1))
    bend = below - 2 * top + above
    off = np.divide((below - above) / 2, bend, out=np.zeros(peaks.shape), where=bend < 0)
    return np.rint((np.clip(off, -0.5, 0.5) + 0.5) * FINE).astype(np.int64)


def spectral_marks(y: np.ndarray, hop: int) -> np.ndarray:
    """Triples of the loudest spectral peaks of each frame, each as one number, without repeats.

    The upper bits name the three frequencies, the lower ``3 * FINE_BITS`` where
    between the frequencies the peaks lie. Volume doesn't change them, and
    moderate noise changes few.
    """
    if len(y) < WINDOW:
        return np.empty(0, np.int64)
    frames, found = sliding_window_view(np.asarray(y, np.float32), WINDOW)[::hop], []
    for at in range(0, len(frames), BLOCK):
        loud = np.abs(np.fft.rfft(frames[at:at + BLOCK] * np.hanning(WINDOW), axis=1))[:, LOWEST:]
        around = sliding_window_view(np.pad(loud, ((0, 0), (NEIGHBOURS, NEIGHBOURS))), 2 * NEIGHBOURS + 1, axis=1).max(axis=-1)
        peaks = np.argpartition(-np.where(loud == around, loud, 0), PEAKS, axis=1)[:, :PEAKS]
        peaks = np.sort(peaks, axis=1).astype(np.int64)
        fine = _steps_off(loud, peaks)
        for triple in combinations(range(PEAKS), 3):
            mark = np.zeros(len(peaks), np.int64)
            for peak in triple:
                mark = mark * WINDOW + peaks[:, peak]
            for peak in triple:
                mark = mark << FINE_BITS | fine[:, peak]
            found.append(np.unique(mark))
    return np.unique(np.concatenate(found))


def best_alignment(part: np.ndarray, whole: np.ndarray) -> tuple[float, int]:
    """The highest correlation of ``part`` with any stretch of ``whole``, and the sample where that stretch starts."""
    part, whole = np.asarray(part, np.float64), np.asarray(whole, np.float64)
    size = 1 << (len(part) + len(whole) - 1).bit_length()
    products = np.fft.irfft(np.fft.rfft(whole, size) * np.conj(np.fft.rfft(part, size)), size)[:len(whole)]
    energy = np.concatenate([[0.0], np.cumsum(whole ** 2)])
    start = np.arange(len(whole))
    stretch = energy[np.minimum(start + len(part), len(whole))] - energy[start]
    # Near-silent stretches are measured against the whole clip, as chance would correlate with them.
    scale = np.sqrt(np.maximum(stretch, 0.01 * energy[-1]) * (part ** 2).sum())
    scores = np.divide(products, scale, out=np.zeros(len(whole)), where=scale > 0)
    at = int(np.argmax(scores))
    return float(scores[at]), at
