"""A small synthetic hospital dataset for tests, designed to cover edge cases."""

import csv
import gzip
import random
import struct
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.sources.schemas import INPUT_SCHEMAS

NAN, INF = float("nan"), float("inf")
BASE_TIME = datetime(2150, 3, 7, 12)


def encode_bmp(pixels: np.ndarray) -> bytes:
    """Encode a (height, width, 3) RGB array as a lossless BMP file."""
    height, width, _ = pixels.shape
    body = b"".join(
        row[:, ::-1].tobytes() + bytes(-3 * width % 4) for row in pixels[::-1]
    )
    header = struct.pack("<IiiHH24x", 40, width, height, 1, 24)
    return struct.pack("<2sI4xI", b"BM", 54 + len(body), 54) + header + body


def at(**offset) -> str:
    return str(BASE_TIME + timedelta(**offset))


def _make_events(item_ids: list[int], unrelated_item_id: int) -> list[tuple]:
    item_a, item_b, item_c = item_ids[:3]
    readings = [
        (1, 10, item_a, at(seconds=-1), 1.0),
        (1, 10, item_a, at(minutes=50), 80.0),
        (1, 10, item_a, at(seconds=0), 90.0),
        (1, 10, item_a, at(hours=1), 0.0),
        (1, 10, item_a, at(hours=23, seconds=3599), -4.0),
        (1, 10, item_a, at(hours=24), 5.0),
        (1, 10, item_b, at(hours=2), 18.0),
        (1, 10, item_b, at(hours=2), NAN),
        (1, 10, item_b, at(hours=2), None),
        (1, 11, item_b, at(days=30, hours=2), 21.0),
        (1, 20, item_c, at(hours=3), 37.0),
        (1, None, item_c, at(hours=3), 37.0),
        (1, 10, unrelated_item_id, at(hours=3), 7.0),
        (2, 20, item_c, at(seconds=0), 36.0),
        (2, 20, item_c, at(hours=1), 39.5),
        (2, 20, item_c, at(hours=15), 38.0),
        (5, 50, item_a, at(hours=4), INF),
        (5, 50, item_b, at(hours=4), -INF),
        (5, 50, item_c, at(hours=4), 999999.0),
        (6, 60, item_a, at(hours=4), 70.0),
        (8, None, item_a, None, NAN),
    ]
    invalid_timestamps = [
        None,
        "",
        "unknown",
        "2150-03-07",
        "2150-03-07 13:00",
        "2150-03-07T13:00:00",
        "2150-3-7 13:00:00",
        " 2150-03-07 13:00:00",
        "2150-03-07 13:00:00\n",
        "2150-03-07 13:00:00.0",
        "2150-03-07 13:00:60",
        "2150-03-07 24:00:00",
        "2150-02-30 13:00:00",
        "0000-00-00 00:00:00",
    ]
    readings += [(1, 10, item_a, timestamp, 66.0) for timestamp in invalid_timestamps]
    comment = 'said "no",\nthen C:\\ward\\'
    events = [
        (3 * n, *row, "" if n % 2 else None, comment) for n, row in enumerate(readings)
    ]
    return [*reversed(events), events[2], events[2], events[14]]


def _scores() -> list[tuple]:
    rng = random.Random(7)

    def sample_scores() -> list[float | None]:
        return [rng.choice([0.0, 0.25, 0.3, 0.5, 0.625, 0.8, 1.0]) for _ in range(4)]

    models = ["sequence", "static", "image", "image"]
    final_scores = [
        (subject, model, None, None, *sample_scores())
        for subject in range(1, 9)
        for model in models
    ]
    final_scores += [
        final_scores[0],
        (1, "image", None, "a", NAN, None, 0.5, 0.5),
        (9, "sequence", None, None, *sample_scores()),
        (9, "static", None, None, *sample_scores()),
        (9, "image", None, None, 0.5, NAN, None, 0.5),
        (1, "Static", None, None, 0.125, 0.125, NAN, NAN),
    ]
    plateau_curve = [
        (1, 0.5, 0.5),
        (2, 0.75, 0.5),
        *[(n, 0.75, 0.5) for n in range(4, 16)],
        (16, 1.0, 0),
    ]
    epoch_scores = [
        (subject, model, epoch, None, *[float(score)] * 4)
        for model in ("sequence", "static")
        for epoch, high, low in plateau_curve
        for subject, score in [(1, high), (3, low), (4, 0.875)]
    ]
    epoch_scores += [
        (1, "image", 1, None, NAN, None, NAN, None),
        (3, "image", 2, None, *sample_scores()),
    ]
    return final_scores + epoch_scores


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return rows by table. Subjects 1-4 and 7 are candidates; 5 has no X-ray and 6 has no stay."""
    pixels = np.random.default_rng(3).integers(0, 256, (20, 9, 7, 3), dtype=np.uint8)
    paths = [
        "p1/s1/b.jpg",
        "p1/s1/a.jpg",
        'copies (100%)/with, "quotes"/a.jpg',
        "_hidden/.deep/er/c.jpg.jpg",
        "d.jpg",
        "p3/e.JPG",
        "p3/e.jpeg",
        "p3/é +[x]/f.jpg",
        "p3/f.jpg.tmp",
        "p6/h.jpg",
        "stray/no_metadata.jpg",
        *[f"p7/m{study}.jpg" for study in range(7)],
    ]
    files = [(path, 2 * seq, encode_bmp(pixels[seq])) for seq, path in enumerate(paths)]
    return {
        "patients": [
            (1, "M", 70),
            (2, "m", None),
            (3, None, 41),
            (5, "F", 55),
            (6, "", 18),
        ]
        + [(7, "M ", 88)],
        "admissions": [
            (10, 1, BASE_TIME, 0, 5),
            (11, 1, BASE_TIME + timedelta(days=30), 1, 2),
            (20, 2, BASE_TIME, 0, 9),
            (50, 5, BASE_TIME, 1, 0),
            (60, 6, BASE_TIME, 0, 1),
            (70, 7, BASE_TIME, 0, 7),
        ],
        "stays": [
            (1, 1, 10, BASE_TIME + timedelta(hours=5), None, 1),
            (2, 1, 10, BASE_TIME, None, 4),
            (3, 1, 10, BASE_TIME - timedelta(hours=5), None, 2),
            (4, 1, 11, BASE_TIME + timedelta(days=30), None, 0),
            (5, 2, 20, BASE_TIME + timedelta(microseconds=1), BASE_TIME, 5),
            (6, 3, 30, BASE_TIME, None, 6),
            (7, 4, 40, BASE_TIME, None, 7),
            (8, 5, 50, BASE_TIME, None, 8),
            (9, 7, 70, BASE_TIME, None, 9),
        ],
        "diagnoses": [
            (1, 10, "0250", 9),
            (1, 10, "0250", 9),
            (1, 11, "250", 9),
            (1, 11, "I12", 9),
            (2, 20, "i12", 10),
            (2, 20, "I12 ", 10),
            (2, 10, "J43", 10),
            (5, 50, "E27", 10),
            (7, 70, "J43", 10),
            (9, 90, "0250", 9),
        ],
        "code_dictionary": [
            ("0250", 9, "DIABETES mellitus"),
            ("250", 9, 'Sprain, "mild"\\'),
            ("I12", 10, "Hypertensive chronic kidney disease"),
            ("E27", 10, " Adrenal mass "),
            ("J43", 9, None),
            ("J43", 10, "Old entry\r\nEmphysema with angina"),
            ("K1", 10, "chronic \u212aidney, heart  failure, rénal"),
            ("K2", 10, ""),
        ],
        "chart_events": _make_events([211, 615, 678], 51300),
        "lab_events": _make_events([51300, 51256, 50889], 211),
        "image_files": [
            *files,
            ("p4/g.jpg", 101, b""),
            ("p2/i.jpg", 103, b"<html>no image"),
        ],
        "image_metadata": [
            ("a", 1, 101, "AP"),
            ("b", 1, 101, None),
            ("c", 1, 99, "PA"),
            ("d", 2, 201, ""),
            ("i", 2, 202, "AP"),
            ("e", 3, 300, "AP"),
            ("f", 3, 301, "AP"),
            ("g", 4, 401, "AP"),
            ("h", 6, 601, "AP"),
            ("Z", 1, 101, "AP"),
            *[(f"m{study}", 7, 1003 - study, "PA") for study in range(7)],
        ],
        "study_labels": [
            (101, 1, 1.0, -1.0, None, 0.0),
            (99, 1, 0.0, 1.0, NAN, 2.0),
            (201, 2, -1.0, None, 1.0, None),
            (300, 3, None, None, 1.0, None),
            (301, 6, 1.0, 1.0, 0.0, 0.0),
            (997, 7, 0.0, 0.0, 0.0, 0.0),
        ],
        "model_scores": _scores(),
        "series_scales": [("labs", 1.0, 4.0), ("vitals", 20.0, 40.0)],
    }


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the input table's declared schema."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_parquet_dataset(
    output_dir: Path, tables: dict[str, list[tuple]], models_dir: Path
) -> Path:
    """Write `tables` as Parquet, copying model tables from `models_dir`; the rest are empty."""
    output_dir.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        table = to_arrow_table(name, tables.get(name, []))
        if name in ("saved_models", "deep_backbone"):
            table = pq.read_table(models_dir / f"{name}.parquet")
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir


def write_csv(table: pa.Table, path: Path) -> None:
    """Write a CSV file without Spark, to mimic output from an external tool."""
    path.parent.mkdir(parents=True, exist_ok=True)
    opener = gzip.open if path.suffix == ".gz" else open
    with opener(path, "wt", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(table.column_names)
        writer.writerows(row.values() for row in table.to_pylist())


def write_raw_dataset(source_dir: Path, output_dir: Path) -> Path:
    """Convert a Parquet dataset to raw image files and gzipped CSVs, with row order replacing `seq`."""
    for name in INPUT_SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name == "image_files":
            for file in table.to_pylist():
                path = output_dir / "images" / file["image_path"]
                path.parent.mkdir(parents=True, exist_ok=True)
                path.write_bytes(file["file_bytes"])
        elif name in ("saved_models", "series_scales", "deep_backbone"):
            pq.write_table(table, output_dir / f"{name}.parquet")
        elif "seq" in table.column_names:
            write_csv(
                table.sort_by("seq").drop_columns("seq"), output_dir / f"{name}.csv.gz"
            )
        else:
            write_csv(table, output_dir / f"{name}.csv.gz")
    return output_dir


def encode_jpeg_segment(marker: int, body: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(body) + 2) + body


def encode_jpeg(
    blocks: np.ndarray, claimed_size: tuple[int, int] | None = None
) -> bytes:
    """Encode uniform 8x8 blocks as a baseline JPEG that decodes losslessly.

    Each block is either one greyscale value or three YCbCr values.
    """
    blocks, bits = np.atleast_3d(blocks).astype(int), []
    components = range(1, blocks.shape[2] + 1)
    for dc_diff in (
        np.diff(blocks.reshape(-1, len(components)), axis=0, prepend=128)
        .ravel()
        .tolist()
    ):
        size = abs(dc_diff).bit_length()
        amplitude = (
            format(dc_diff if dc_diff > 0 else dc_diff + 2**size - 1, f"0{size}b")
            if size
            else ""
        )
        bits.append(f"{size:04b}{amplitude}0")
    bits = "".join(bits)
    bits += "1" * (-len(bits) % 8)
    height, width = claimed_size or (8 * count for count in blocks.shape[:2])
    frame = struct.pack(">BHHB", 8, height, width, len(components))
    scan = b"".join(bytes([component, 0]) for component in components)
    return b"".join(
        [
            b"\xff\xd8",
            encode_jpeg_segment(0xDB, bytes([0] + [8] * 64)),
            encode_jpeg_segment(
                0xC0,
                frame
                + b"".join(bytes([component, 0x11, 0]) for component in components),
            ),
            encode_jpeg_segment(
                0xC4, bytes([0x00, 0, 0, 0, 12, *[0] * 12, *range(12)])
            ),
            encode_jpeg_segment(0xC4, bytes([0x10, 1, *[0] * 15, 0])),
            encode_jpeg_segment(
                0xDA, bytes([len(components)]) + scan + bytes([0, 63, 0])
            ),
            int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\x00"),
            b"\xff\xd9",
        ]
    )
