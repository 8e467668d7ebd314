"""Signal kernels against analytic signals."""

import io
import struct
import wave

import numpy as np
import pytest

from tunelake.functions import audio_dsp as dsp


def wav_bytes(samples: np.ndarray, rate: int, channels: int = 1) -> bytes:
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(2)
        w.setframerate(rate)
        w.writeframes(np.asarray(samples, dtype="<i2").tobytes())
    return buf.getvalue()


def test_silence_gives_floor_mfcc_and_zero_rest():
    feats = dsp.clip_features(np.zeros(22050))
    assert feats[0] == pytest.approx(-100 * np.sqrt(128), abs=1e-6)
    assert np.allclose(feats[1:], 0.0, atol=1e-9)


def test_sine_at_bin_100_has_known_centroid():
    n = np.arange(22050 * 2)
    y = np.sin(2 * np.pi * 100 * n / 2048)
    cent = dsp.centroid_from_magnitude(dsp.magnitude_spectrogram(y))
    assert cent[10] == pytest.approx(1076.6602, rel=1e-4)


def test_alternating_signal_crosses_every_sample():
    y = np.tile([1.0, -1.0], 22050)
    z = dsp.zero_crossing_rate(y)
    assert z[10] == pytest.approx(2047 / 2048)


def test_frame_count_and_truncation_of_long_clip():
    info = dsp.parse_wav(wav_bytes(np.zeros(45 * 22050), 22050))
    y = dsp.resample(dsp.mono_samples(info), info.sample_rate)
    assert len(y) == 661_500
    assert dsp.frame_count(len(y)) == 1292
    info44 = dsp.parse_wav(wav_bytes(np.zeros(45 * 44100), 44100))
    assert len(dsp.resample(dsp.mono_samples(info44), 44100)) == 661_500


@pytest.mark.parametrize("rate", [8000, 11025, 16000, 44100])
def test_resampling_keeps_an_in_band_tone(rate):
    t = np.arange(rate) / rate
    x = 0.5 * np.sin(2 * np.pi * 440.0 * t)
    y = dsp.resample(x, rate)
    assert len(y) == dsp.resampled_length(len(x), rate)
    ideal = 0.5 * np.sin(2 * np.pi * 440.0 * np.arange(len(y)) / 22050)
    interior = slice(2000, len(y) - 2000)
    assert np.max(np.abs(y[interior] - ideal[interior])) < 0.02


def test_stereo_is_averaged_and_scaled():
    pcm = np.array([[16384, -16384], [32767, 32767]]).reshape(-1)
    info = dsp.parse_wav(wav_bytes(pcm, 22050, channels=2))
    assert info.channels == 2 and info.frames == 2
    assert np.allclose(dsp.mono_samples(info), [0.0, 32767 / 32768])


@pytest.mark.parametrize("raw", [
    b"",
    bytes(range(200)),
    b"RIFF\x00\x01\x00\x00WAVEfmt ",
    b"RIFF\x24\x00\x00\x00WAVEfmt \x10\x00\x00\x00\x01\x00\x01\x00\x22\x56\x00\x00\x44\xac\x00\x00\x02\x00\x10\x00",
])
def test_broken_files_are_rejected(raw):
    with pytest.raises(dsp.DecodeError):
        dsp.parse_wav(raw)


def test_eight_bit_pcm_is_rejected():
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(1)
        w.setsampwidth(1)
        w.setframerate(8000)
        w.writeframes(bytes(100))
    with pytest.raises(dsp.DecodeError):
        dsp.parse_wav(buf.getvalue())


def test_mel_filters_match_their_definition():
    fb = dsp.mel_filters()
    assert fb.shape == (128, 1025)
    edges = dsp.mel_to_hz(np.linspace(0, dsp.hz_to_mel(11025.0), 130))
    peak = int(np.argmax(fb[40]))
    assert abs(np.linspace(0, 11025, 1025)[peak] - edges[41]) < 11025 / 1024 * 1.01
    assert np.allclose(dsp.hz_to_mel(dsp.mel_to_hz(np.array([3.0, 20.0, 40.0]))), [3.0, 20.0, 40.0])


def test_dct_is_orthonormal():
    m = dsp.dct_matrix(128, 128)
    assert np.allclose(m @ m.T, np.eye(128), atol=1e-10)


def test_header_field_order():
    raw = wav_bytes(np.zeros(10), 16000)
    assert struct.unpack("<I", raw[24:28])[0] == 16000


def test_a_long_clip_takes_little_memory():
    """30 s of made-up noise; the clip itself takes 16 MB at most."""
    import tracemalloc

    x = np.random.default_rng(0).normal(size=30 * 44_100) * 0.1
    tracemalloc.start()
    try:
        dsp.clip_features(dsp.resample(x, 44_100))
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


def test_centroids_of_a_long_clip_take_little_memory():
    """30 s of made-up noise."""
    import tracemalloc

    y = np.random.default_rng(0).normal(size=30 * dsp.TARGET_RATE) * 0.1
    tracemalloc.start()
    try:
        dsp.centroid_from_magnitude(dsp.magnitude_spectrogram(y))
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()
