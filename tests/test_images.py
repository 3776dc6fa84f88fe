"""Test image jobs against naive reference implementations."""

import tracemalloc
from itertools import product

import numpy as np
import pytest

from tests.compare import rows
from tests.made_up import encode_bmp, encode_jpeg
from wardlens.sources.delivery import Delivery

RNG = np.random.default_rng(11)
BLOCKS = RNG.integers(0, 256, (4, 5), dtype=np.uint8)
EXPECTED_PIXELS = {
    "grey.jpg": np.dstack([np.kron(BLOCKS, np.ones((8, 8), np.uint8))] * 3),
    "red.jpg": np.tile(np.uint8([255, 0, 0]), (1, 1, 1)),
    "colour.jpg": RNG.integers(0, 256, (13, 30, 3), dtype=np.uint8),
    "large.jpg": RNG.integers(0, 256, (500, 100, 3), dtype=np.uint8),
}
VALID_JPEG = encode_jpeg(BLOCKS)
# These test files are intentionally corrupt.
TRUNCATED_FILES = {
    "cut.jpg": VALID_JPEG[:-12],
    "header_only.jpg": VALID_JPEG[: VALID_JPEG.index(b"\xff\xda") + 10],
}
UNREADABLE_FILES = {
    "empty.jpg": b"",
    "text.jpg": b"<html>not found",
    "half_header.jpg": VALID_JPEG[:40],
}


@pytest.fixture(scope="module")
def gallery(deliver):
    files = {path: encode_bmp(pixels) for path, pixels in EXPECTED_PIXELS.items()}
    files |= (
        {"grey.jpg": VALID_JPEG, "ignored.JPG": VALID_JPEG}
        | TRUNCATED_FILES
        | UNREADABLE_FILES
    )
    subject_by_image = {"grey": 1, "colour": 1, "text": 1, "empty": 2}
    return deliver(
        image_files=[
            (path, seq, content) for seq, (path, content) in enumerate(files.items())
        ],
        image_metadata=[
            (name, subject_id, subject_id, None)
            for name, subject_id in subject_by_image.items()
        ],
    )


def resize_rows(pixels):
    scale, resized = len(pixels) / 224, []
    for row in range(224):
        distances = np.abs(np.arange(len(pixels)) + 0.5 - (row + 0.5) * scale)
        weights = np.maximum(1 - distances / max(scale, 1), 0)
        resized.append(np.average(pixels, axis=0, weights=weights))
    return np.array(resized)


def reference_tensor(pixels, flipped=False, angle=0.0):
    resized = resize_rows(resize_rows(pixels).swapaxes(0, 1)).swapaxes(0, 1)
    source = resized[:, ::-1] if flipped else resized
    rotated = np.zeros((224, 224, 3))
    inverse_rotation = np.exp(-1j * np.radians(angle))
    for row, column in product(range(224), repeat=2):
        point = complex(column - 111.5, 111.5 - row) * inverse_rotation
        x, y = point.real + 112, 112 - point.imag
        if 0 <= x < 224 and 0 <= y < 224:
            rotated[row, column] = source[int(y), int(x)]
    return ((rotated / 255 - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225]).transpose(
        2, 0, 1
    )


def quadrant_means(channel):
    return [
        channel[r : r + 112, c : c + 112].mean() for r, c in product([0, 112], repeat=2)
    ]


def reference_embedding(tensor, weights):
    embedding = np.zeros(64)
    for filter_idx, row, column in product(range(16), range(8), range(8)):
        patch = tensor[:, 28 * row : 28 * row + 28, 28 * column : 28 * column + 28]
        response = (patch * weights["image.conv"][filter_idx]).sum() + weights[
            "image.conv_bias"
        ][filter_idx]
        embedding[4 * filter_idx + 2 * (row // 4) + column // 4] += (
            max(response, 0) / 16
        )
    return embedding


@pytest.fixture(scope="module")
def tensors():
    return {path: reference_tensor(pixels) for path, pixels in EXPECTED_PIXELS.items()}


def test_decoder_downscales_large_images(spark, gallery):
    bitmap = (
        Delivery(spark, gallery)
        .xray_bitmaps()
        .filter("image_path = 'large.jpg'")
        .first()
        .bitmap
    )
    assert (*bitmap[:3], len(bitmap.levels)) == (224, 100, 3, 2 * 224 * 100 * 3)
    assert (bitmap.full_height, bitmap.full_width) == (500, 100)
