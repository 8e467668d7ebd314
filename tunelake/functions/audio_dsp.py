"""Per-clip signal kernels: WAV decoding, resampling and frame features.

These run inside Arrow-batched Spark tasks, one clip at a time: the
mel-spectrogram floor (maximum minus 80 dB) depends on the whole clip, so a clip
is the natural unit of parallel work. Constants are the common defaults of
music-analysis toolkits and are parameters of the functions.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

TARGET_RATE = 22050
MAX_SECONDS = 30
N_FFT = 2048
HOP = 512
N_MELS = 128
N_MFCC = 13
TOP_DB = 80.0
AMIN = 1e-10
BLOCK = 64              # frames worked on at a time, which bounds the memory that a long clip takes
ZERO_THRESHOLD = 1e-10


class DecodeError(ValueError):
    """The bytes are not a usable 16-bit PCM WAV file."""


@dataclass
class WavInfo:
    sample_rate: int
    channels: int
    frames: int
    data: bytes


def parse_wav(raw: bytes) -> WavInfo:
    """Read the format and data chunks of a RIFF/WAVE file holding 16-bit PCM."""
    if raw is None or len(raw) < 12:
        raise DecodeError("too short for a RIFF header")
    if raw[0:4] != b"RIFF" or raw[8:12] != b"WAVE":
        raise DecodeError("not a RIFF/WAVE file")
    pos = 12
    fmt = None
    data = None
    while pos + 8 <= len(raw):
        cid = raw[pos:pos + 4]
        size = struct.unpack("<I", raw[pos + 4:pos + 8])[0]
        body = raw[pos + 8:pos + 8 + size]
        if cid == b"fmt ":
            if len(body) < 16:
                raise DecodeError("format chunk cut short")
            fmt = struct.unpack("<HHIIHH", body[:16])
            if fmt[0] == 0xFFFE and len(body) >= 26:
                sub = struct.unpack("<H", body[24:26])[0]
                fmt = (sub,) + fmt[1:]
        elif cid == b"data":
            if len(body) < size:
                raise DecodeError("data chunk cut short")
            data = body
            break
        pos += 8 + size + (size & 1)
    if fmt is None:
        raise DecodeError("no format chunk")
    tag, channels, rate, _, block_align, bits = fmt
    if tag != 1:
        raise DecodeError(f"not PCM (format tag {tag})")
    if bits != 16:
        raise DecodeError(f"{bits}-bit samples are not supported")
    if channels < 1 or rate < 1:
        raise DecodeError("bad channel count or sample rate")
    if data is None:
        raise DecodeError("no data chunk")
    frame_bytes = 2 * channels
    frames = len(data) // frame_bytes
    if frames < 1:
        raise DecodeError("data chunk holds no sample")
    return WavInfo(int(rate), int(channels), int(frames), data[: frames * frame_bytes])


def mono_samples(info: WavInfo, max_seconds: float = MAX_SECONDS) -> np.ndarray:
    """The first ``max_seconds`` as float64 in [-1, 1], channels averaged."""
    keep = min(info.frames, int(max_seconds * info.sample_rate))
    pcm = np.frombuffer(info.data, dtype="<i2", count=keep * info.channels).reshape(keep, info.channels)
    return pcm.astype(np.float64).mean(axis=1) / 32768.0


def resampled_length(n: int, rate_in: int, rate_out: int = TARGET_RATE) -> int:
    return -(-n * rate_out // rate_in)


@lru_cache(maxsize=32)
def _filter_bank(up: int, down: int, half_width: int, beta: float):
    """Windowed-sinc interpolation filters, one per output phase."""
    cutoff = min(1.0, up / down)
    span = int(math.ceil(half_width / cutoff))
    taps = np.arange(-span + 1, span + 1)
    phases = np.arange(up) / up
    d = phases[:, None] - taps[None, :]
    x = np.clip(d / (span + 1), -1.0, 1.0)
    window = np.i0(beta * np.sqrt(1.0 - x * x)) / np.i0(beta)
    return span, taps, cutoff * np.sinc(cutoff * d) * window


def resample(x: np.ndarray, rate_in: int, rate_out: int = TARGET_RATE, half_width: int = 64,
             beta: float = 8.6, chunk: int = 2048) -> np.ndarray:
    """Band-limited resampling by windowed-sinc interpolation at exact output times."""
    n_out = resampled_length(len(x), rate_in, rate_out)
    if rate_in == rate_out:
        return x.copy()
    g = math.gcd(rate_in, rate_out)
    up, down = rate_out // g, rate_in // g
    span, taps, bank = _filter_bank(up, down, half_width, beta)
    padded = np.concatenate([np.zeros(span), x, np.zeros(span + 2)])
    out = np.empty(n_out)
    for start in range(0, n_out, chunk):
        i = np.arange(start, min(n_out, start + chunk))
        pos = i * down
        base = pos // up
        phase = pos % up
        idx = base[:, None] + taps[None, :] + span
        out[start:start + len(i)] = np.einsum("ij,ij->i", padded[idx], bank[phase])
    return out


def load_clip(raw: bytes, max_seconds: float = MAX_SECONDS, rate: int = TARGET_RATE,
              decoder=None) -> tuple[WavInfo | None, np.ndarray]:
    """Decode, keep the first ``max_seconds``, average channels and resample to ``rate``.

    ``decoder(raw) -> (samples, sample_rate)`` replaces the built-in 16-bit PCM
    WAV reader (for example an MP3 decoder); ``samples`` is float in [-1, 1],
    shaped (frames,) or (frames, channels).
    """
    if decoder is None:
        info = parse_wav(raw)
        return info, resample(mono_samples(info, max_seconds), info.sample_rate, rate)
    samples, sr = decoder(raw)
    y = np.asarray(samples, dtype=np.float64)
    if y.ndim == 2:
        y = y.mean(axis=1)
    y = y[: int(max_seconds * sr)]
    if len(y) == 0:
        raise DecodeError("decoder returned no samples")
    return None, resample(y, int(sr), rate)


def frame_count(n_samples: int, hop: int = HOP) -> int:
    return 1 + n_samples // hop


def frames(y: np.ndarray, n_fft: int = N_FFT, hop: int = HOP, mode: str = "constant") -> Iterator[np.ndarray]:
    """Centred frames in blocks: the clip padded by n_fft/2 on each side (zeros or edge copies)."""
    all_frames = sliding_window_view(np.pad(y, n_fft // 2, mode=mode), n_fft)[::hop]
    for at in range(0, frame_count(len(y), hop), BLOCK):
        yield all_frames[at:at + BLOCK]


@lru_cache(maxsize=4)
def hann(n: int = N_FFT) -> np.ndarray:
    """Periodic Hann window."""
    return 0.5 - 0.5 * np.cos(2.0 * np.pi * np.arange(n) / n)


def magnitude_spectrogram(y: np.ndarray, n_fft: int = N_FFT, hop: int = HOP) -> np.ndarray:
    """|STFT| with shape (frames, n_fft/2 + 1)."""
    return np.concatenate([np.abs(np.fft.rfft(block * hann(n_fft), axis=1)) for block in frames(y, n_fft, hop)])


def hz_to_mel(f):
    """Slaney mel scale: linear below 1 kHz, logarithmic above."""
    f = np.asarray(f, dtype=np.float64)
    return np.where(f < 1000.0, 3.0 * f / 200.0, 15.0 + 27.0 * np.log(np.maximum(f, 1e-12) / 1000.0) / np.log(6.4))


def mel_to_hz(m):
    m = np.asarray(m, dtype=np.float64)
    return np.where(m < 15.0, 200.0 * m / 3.0, 1000.0 * np.exp((m - 15.0) * np.log(6.4) / 27.0))


@lru_cache(maxsize=4)
def mel_filters(rate: int = TARGET_RATE, n_fft: int = N_FFT, n_mels: int = N_MELS) -> np.ndarray:
    """Triangular filters from 0 Hz to rate/2, each scaled by 2 / (f_hi - f_lo)."""
    fft_hz = np.linspace(0.0, rate / 2.0, n_fft // 2 + 1)
    edges = mel_to_hz(np.linspace(hz_to_mel(0.0), hz_to_mel(rate / 2.0), n_mels + 2))
    lo, mid, hi = edges[:-2, None], edges[1:-1, None], edges[2:, None]
    rising = (fft_hz[None, :] - lo) / (mid - lo)
    falling = (hi - fft_hz[None, :]) / (hi - mid)
    weights = np.maximum(0.0, np.minimum(rising, falling))
    return weights * (2.0 / (edges[2:] - edges[:-2]))[:, None]


@lru_cache(maxsize=4)
def dct_matrix(n_in: int = N_MELS, n_out: int = N_MFCC) -> np.ndarray:
    """Orthonormal DCT-II rows 0..n_out-1."""
    k = np.arange(n_out)[:, None]
    n = np.arange(n_in)[None, :]
    m = np.cos(np.pi * k * (2 * n + 1) / (2.0 * n_in)) * np.sqrt(2.0 / n_in)
    m[0] /= np.sqrt(2.0)
    return m


def mfcc_from_magnitude(mag: np.ndarray, rate: int = TARGET_RATE, n_mfcc: int = N_MFCC) -> np.ndarray:
    """(frames, n_mfcc) cepstral coefficients; the dB floor is the clip's maximum minus 80."""
    mel = (mag ** 2) @ mel_filters(rate, (mag.shape[1] - 1) * 2).T
    db = 10.0 * np.log10(np.maximum(mel, AMIN))
    db = np.maximum(db, db.max() - TOP_DB)
    return db @ dct_matrix(mel.shape[1], n_mfcc).T


def centroid_from_magnitude(mag: np.ndarray, rate: int = TARGET_RATE) -> np.ndarray:
    """Magnitude-weighted mean frequency per frame; 0 for a silent frame."""
    freqs = np.linspace(0.0, rate / 2.0, mag.shape[1])
    total = mag.sum(axis=1)
    num = mag @ freqs
    return np.where(total > 0, num / np.where(total > 0, total, 1.0), 0.0)


def zero_crossing_rate(y: np.ndarray, n_fft: int = N_FFT, hop: int = HOP) -> np.ndarray:
    """Share of sign changes inside each edge-padded frame (|x| <= 1e-10 is zero, zero is positive)."""
    rates = []
    for block in frames(y, n_fft, hop, "edge"):
        negative = block < -ZERO_THRESHOLD
        rates.append((negative[:, 1:] != negative[:, :-1]).sum(axis=1) / float(n_fft))
    return np.concatenate(rates)


def clip_features(y: np.ndarray, rate: int = TARGET_RATE) -> np.ndarray:
    """The 15-number vector: mean MFCC 0-12, mean centroid, mean zero-crossing rate."""
    mag = magnitude_spectrogram(y)
    return np.concatenate([
        mfcc_from_magnitude(mag, rate).mean(axis=0),
        [centroid_from_magnitude(mag, rate).mean()],
        [zero_crossing_rate(y).mean()],
    ])
