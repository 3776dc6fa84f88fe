import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_tables_equal, rows
from tests.made_up import INF, make_edge_case_tables
from wardlens.operators.groups import profile_columns
from wardlens.plans import series
from wardlens.session import (
    ScratchScope,
    materialize,
    run_concurrently,
    create_small_df,
)
from wardlens.sources.delimited import scan_csv, write_csv
from wardlens.sources.delivery import Delivery
from wardlens.sources.files import export_files, load_files, scan_file_manifest
from wardlens.sources.filesystem import exists
from wardlens.sources.java import load_java_function
from wardlens.sources.outputs import Outputs
from wardlens.sources.schemas import INPUT_SCHEMAS
from wardlens.sources.snapshots import SnapshotTable
from wardlens.sources.updates import UpsertTable

EDGE_CASE_TEXTS = [
    "007",
    " padded ",
    'a,"b"',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "bare\rreturn",
    "#first",
    "NaN",
    "é𝄞",
    "long " * 5000,
    None,
]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_csv_round_trip_preserves_strings_and_arrays(spark, tmp_path, compression):
    schema = "text string, id bigint, paths array<string>"
    records = [
        (text, n, [text, "x"] if text else None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = create_small_df(spark, records, schema)
    write_csv(df.limit(1), f"{tmp_path}/t")
    write_csv(df, f"{tmp_path}/t", compression)
    assert_tables_equal(scan_csv(spark, f"{tmp_path}/t", schema), df)


def test_scan_csv_resolves_columns_by_name(spark, tmp_path):
    path = tmp_path / "labels.csv"
    path.write_bytes(
        b"extra,Pleural Effusion,subject_id\r\nx,nan,1\r\ny,-inf,2\r\nz,,3\r\n"
    )
    columns = ["subject_id", "pleural_effusion"]
    labels_df = scan_csv(spark, str(path), INPUT_SCHEMAS["study_labels"], columns)
    assert rows(labels_df) == [(1, None), (2, -INF), (3, None)]
    with pytest.raises(
        ValueError, match="lacks the required columns: study_id, pneumonia"
    ):
        scan_csv(spark, str(path), INPUT_SCHEMAS["study_labels"])


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        ("1.5,2,2150-01-01 10:00:00", "subject_id must be bigint, not: 1.5"),
        (",2,2150-01-01 10:00:00", "subject_id must not be empty"),
        ("1,2,soon", "intime must be timestamp_ntz, not: soon"),
        ("1,2,2150-03-01 1", "intime must be timestamp_ntz, not: 2150-03-01 1"),
    ],
)
def test_invalid_stay_values_fail_the_job(spark, tmp_path, record, complaint):
    # The records are intentionally malformed.
    (tmp_path / "stays.csv").write_text(f"subject_id,hadm_id,intime\n{record}\n")
    with pytest.raises(PySparkException, match=complaint):
        Delivery(spark, tmp_path)["stays"].collect()


@pytest.mark.parametrize("job", [series.build_vitals, series.build_labs])
def test_truncated_stay_timestamp_fails_series_jobs(spark, awkward_raw, tmp_path, job):
    # The stay timestamp is intentionally truncated.
    (tmp_path / "stays.csv").write_text("subject_id,hadm_id,intime\n1,10,2150\n")
    paths = {
        name: awkward_raw / f"{name}.csv.gz" for name in ("chart_events", "lab_events")
    }
    cohort_df = create_small_df(spark, [(1,)], "subject_id bigint")
    with pytest.raises(
        PySparkException, match="intime must be timestamp_ntz, not: 2150"
    ):
        job(spark, paths | {"stays": tmp_path / "stays.csv"}, cohort=cohort_df)


def test_scan_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("subject_id,hadm_id\n1,2\n")
    (tmp_path / "b.csv").write_text("hadm_id,subject_id\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        scan_csv(spark, str(tmp_path), "subject_id bigint, hadm_id bigint").collect()


def test_profile_includes_columns_of_empty_table(spark):
    profile_df = profile_columns(
        {"t": create_small_df(spark, [], "id int, name string")}
    )
    assert rows(profile_df) == [("t", "id", 0, 0, 0, None), ("t", "name", 0, 0, 0, 0)]


@pytest.mark.parametrize("hand_back_at", [1, 256])
def test_manifest_lists_files_recursively(spark, awkward_raw, hand_back_at):
    expected = {
        (path, len(content))
        for path, _, content in make_edge_case_tables()["image_files"]
    }
    manifest_df = scan_file_manifest(
        spark, f"{awkward_raw}/images/", hand_back_at=hand_back_at
    )
    assert sorted(rows(manifest_df)) == sorted(expected)


def mount(spark, folder) -> str:
    """Mount a local directory in ViewFs and return a URI that only Hadoop can resolve."""
    mount_table = f"m{abs(hash(folder))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./in", folder.as_uri()
    )
    return f"viewfs://{mount_table}/in"


@pytest.mark.parametrize(
    "place", [lambda spark, folder: str(folder), mount], ids=["own", "store"]
)
def test_manifest_lists_all_files_in_wide_directory(spark, tmp_path, place):
    paths = [f"{n}.jpg" for n in range(3_000)] + [f"p {n}%41/x.jpg" for n in range(300)]
    for path in paths:
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(path)
    manifest_df = scan_file_manifest(
        spark, place(spark, tmp_path), ".jpg", hand_back_at=16
    )
    assert sorted(rows(manifest_df)) == sorted((path, len(path)) for path in paths)


def test_manifest_preserves_unicode_paths_and_skips_broken_symlinks(spark, tmp_path):
    path = "Ro\u0308ntgen/胸部 é:1.jpg"
    (tmp_path / path).parent.mkdir()
    (tmp_path / path).touch()
    (tmp_path / "link.jpg").symlink_to(tmp_path / "gone.jpg")
    assert rows(scan_file_manifest(spark, str(tmp_path), hand_back_at=1)) == [(path, 0)]


def test_file_listing_fetches_entries_lazily(spark, tmp_path):
    files = [tmp_path / f"{n}.jpg" for n in range(200)]
    for file in files:
        file.touch()
    file_lister = load_java_function(spark, "WardlensListFiles")
    file_lister.setUp(spark._jsc.hadoopConfiguration(), f"file:{tmp_path}", "", 1)
    entries = file_lister.call(spark.sql("SELECT ''")._jdf.first())
    assert next(entries).getLong(2) == 0
    for file in files:
        file.write_text("grown")
    assert [row.getLong(2) for row in entries] == [5] * 199


def test_export_and_load_files_round_trip(spark, tmp_path):
    contents = [("a %20/x.gz", b"\x00\xff"), ("y", b"")]
    files_df = create_small_df(spark, contents, "p string, file_bytes binary")
    assert rows(export_files(files_df, "p", str(tmp_path))) == [
        ("a %20/x.gz", 2),
        ("y", 0),
    ]
    paths_df = create_small_df(
        spark, [("a %20/x.gz",), ("y",), ("missing",), ("",)], "p string"
    )
    assert_tables_equal(load_files(paths_df, "p", str(tmp_path)), files_df)


@pytest.mark.parametrize("path", ["../escape", "/escape"])
def test_export_rejects_path_traversal(spark, tmp_path, path):
    files_df = create_small_df(spark, [(path, b"x")], "p string, file_bytes binary")
    with pytest.raises(PySparkException, match="leads out of its folder"):
        export_files(files_df, "p", f"{tmp_path}/inner")


def test_upsert_table_applies_batches_in_order_and_stores_plain_parquet(
    spark, tmp_path
):
    table = UpsertTable(spark, f"{tmp_path}/t", "k int, v string", ["k"])
    expected = {}
    assert rows(table.read()) == []
    batches = [{1: "a", 2: "b"}, {2: None, 3: "c"}, {}, {1: "d"}]
    for batch_id, updates in enumerate(batches):
        table.write(batch_id, create_small_df(spark, updates.items(), table.schema))
        expected |= updates
        assert rows(table.read()) == sorted(expected.items())
    table.write(0, create_small_df(spark, batches[0].items(), table.schema))
    assert rows(table.read()) == sorted(expected.items())
    assert rows(table.read(1)) == [(1, "a"), (2, None), (3, "c")]
    assert sorted(pq.read_table(tmp_path / "t")["batch"].to_pylist()) == [0, 0, 1, 1, 3]
    with pytest.raises(ValueError, match="lacks batch 4"):
        table.read(5)


def test_snapshot_publish_is_atomic_and_expires_old_snapshots(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).publish(spark.range(1))
    snapshots = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(Exception, match="Stopped"):
        snapshots.publish(
            spark.range(9).filter("id < 8 OR raise_error('Stopped') IS NULL")
        )
    assert snapshots.read().count() == 1
    for size in (2, 3, 4):
        snapshots.publish(spark.range(size))
    assert snapshots.read().count() == 4
    # The first snapshot is retained because it belongs to a different run.
    assert sorted(int(path.parent.name) for path in tmp_path.glob("*/_SUCCESS")) == [
        0,
        3,
        4,
    ]


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    with ScratchScope():
        with ScratchScope() as inner_scope:
            (intermediate_df,) = run_concurrently(
                spark, lambda: materialize(spark.range(3))
            )
            result = inner_scope.keep(intermediate_df)
            files = intermediate_df.inputFiles()[0], result.inputFiles()[0]
        assert [exists(spark, file) for file in files] == [
            False,
            True,
        ] and result.count() == 3
    assert not exists(spark, files[1])


def test_uncommitted_outputs_are_ignored(spark, tmp_path):
    def write_uncommitted_output(folder):
        folder.mkdir()
        pq.write_table(pa.table({"id": [99]}), folder / "part-0.parquet")

    table = UpsertTable(spark, f"{tmp_path}/t", "id bigint", ["id"])
    table.write(0, spark.range(1))
    write_uncommitted_output(tmp_path / "t" / "batch=1")
    assert rows(table.read()) == [(0,)]

    outputs = Outputs(spark, tmp_path, "test")
    write_uncommitted_output(tmp_path / "stage")
    assert rows(outputs.stage("stage", lambda: spark.range(1))) == [(0,)]
    assert rows(outputs.stage("stage", pytest.fail)) == [(0,)]


@pytest.mark.parametrize("foreign", ["patients.csv", "patients.csv/notes.txt"])
def test_outputs_do_not_overwrite_unrelated_files(spark, tmp_path, foreign):
    (tmp_path / foreign).parent.mkdir(exist_ok=True)
    (tmp_path / foreign).write_text("keep me")
    with pytest.raises(FileExistsError, match="not an earlier output"):
        Outputs(spark, tmp_path, "test").csv("patients", spark.range(1))
    assert (tmp_path / foreign).read_text() == "keep me"


def test_export_tasks_do_not_share_a_staging_directory(spark, tmp_path):
    files_df = create_small_df(
        spark, [("a/x", b"1"), ("b/y", b"2")], "p string, file_bytes binary"
    )
    export_files(files_df, "p", str(tmp_path))
    actual = sorted(str(path.relative_to(tmp_path)) for path in tmp_path.rglob("*"))
    assert actual == ["a", "a/x", "b", "b/y"]
