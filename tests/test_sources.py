import io
from datetime import UTC, datetime
from decimal import Decimal
from email.message import Message
from urllib.request import BaseHandler, OpenerDirector
from urllib.response import addinfourl

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from askhouse.model import Dataset
from askhouse.plans.silver import upsert_silver
from askhouse.sources import http
from askhouse.sources.exports import Exports
from askhouse.sources.folders import scan_yearly
from askhouse.sources.records import read_records
from askhouse.sources.urls import PublishedFiles, read_yearly_urls
from tests.support import assert_rows_equal, collect_tuples


def write(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path, row_group_size=10)


def test_scan_normalizes_column_names_and_merges_schemas_across_folders(
    spark, tmp_path
):
    root = tmp_path / "lake_7"
    write(root / "votes_2020/f_1.parquet", Id=[1], PostId=[10])
    write(root / "votes_2021/f.parquet", note=["x"], post_id=[20], id=[2])
    write(root / "votes_undated/f_3.parquet", id=pa.array([3], pa.int32()))
    write(root / "voters_2020/f.parquet", id=[4])
    (root / "votes_2022").mkdir()
    for non_data_file in ("votes_2020/a_note.txt", "votes_notes.txt"):
        (root / non_data_file).write_text("not data")
    assert_rows_equal(
        scan_yearly(spark, str(root), "votes").select("id", "post_id", "note", "year"),
        [(1, 10, None, "2020"), (2, 20, "x", "2021"), (3, None, None, "")],
    )


def test_scan_merges_schemas_within_a_folder(spark, tmp_path):
    write(tmp_path / "votes_2020/a.parquet", Id=[1], PostId=[10])
    write(tmp_path / "votes_2020/b.parquet", note=["x"], post_id=[20], id=[2])
    scanned_df = scan_yearly(spark, str(tmp_path), "votes").select(
        "id", "post_id", "note"
    )
    assert_rows_equal(scanned_df, [(1, 10, None), (2, 20, "x")])


def test_scan_prunes_unselected_years(spark, tmp_path):
    for year in (2019, 2020):
        write(tmp_path / f"votes_{year}/f.parquet", id=[year])
    selected_df = scan_yearly(spark, str(tmp_path), "votes", [2020, 2020])
    filtered_df = scan_yearly(spark, str(tmp_path), "votes").filter("year = '2020'")
    assert len(selected_df.inputFiles()) == len(filtered_df.inputFiles()) == 1
    assert_rows_equal(selected_df, [(2020, "2020")])


def test_scan_rejects_missing_folders_and_column_name_collisions(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_yearly(spark, str(tmp_path), "votes")
    write(tmp_path / "votes_2020/f.parquet", PostId=[1], post_id=[2])
    with pytest.raises(ValueError, match="same snake_case name"):
        scan_yearly(spark, str(tmp_path), "votes")
    with pytest.raises(AnalysisException, match="votes_2018"):
        scan_yearly(spark, str(tmp_path), "votes", [2018])


def test_published_files(spark, tmp_path):
    write(tmp_path / "users.parquet", Id=[7])
    for year in (2019, 2020):
        write(tmp_path / f"votes/{year}.parquet", Id=[year, year, None])
    source = PublishedFiles(spark, tmp_path.as_uri())
    base_url = f"{tmp_path.as_uri()}/votes/"
    assert_rows_equal(source.read(Dataset("users")), [(7,)])
    assert source.read(Dataset("votes", 2019)).count() == 3
    assert_rows_equal(
        read_yearly_urls(spark, base_url, [2020]),
        [(2020, "2020.parquet"), (2020, "2020.parquet"), (None, "2020.parquet")],
    )
    with pytest.raises(AnalysisException, match="2021.parquet"):
        read_yearly_urls(spark, base_url, [2020, 2021])


def test_read_records_returns_same_rows_from_silver_and_exports(spark, lake, odd_site):
    upsert_silver(
        lake.silver.table("votes"), Exports(spark, odd_site).delivery("votes")
    )
    silver_df = read_records(spark, lake.silver.path, "votes").drop("load_date")
    assert_rows_equal(silver_df, collect_tuples(read_records(spark, odd_site, "votes")))


@pytest.mark.parametrize("size", [0, 35])
def test_range_reader_matches_native_spark_reader(spark, tmp_path, size):
    path = tmp_path / "2020.parquet"
    samples = {
        "small": pa.array([255], pa.uint8()),
        "huge": pa.array([2**64 - 1], pa.uint64()),
        "bytes": pa.array([b"\xff\x00"]),
        "text": pa.array([None], pa.string()),
        "local": pa.array([datetime(2020, 3, 8, 2, 30)], pa.timestamp("ms")),
        "zoned": pa.array(
            [datetime(2020, 1, 1, tzinfo=UTC)], pa.timestamp("ms", "UTC")
        ),
        "price": pa.array([Decimal("1.25")]),
        "nested": pa.array([{"items": [1, None]}]),
    }
    columns = {name: sample.take([0] * 35)[:size] for name, sample in samples.items()}
    write(path, Id=pa.array(range(size), pa.int64()), **columns)
    ranged_df = http.read_http_parquet(spark, path.as_uri(), task_bytes=1, batch_rows=4)
    native_df = spark.read.parquet(str(path))
    assert ranged_df.dtypes == native_df.dtypes
    assert ranged_df.orderBy("Id").collect() == native_df.orderBy("Id").collect()
    assert ranged_df.selectExpr("spark_partition_id()").distinct().count() == -(
        -size // 10
    )


def test_range_reader_reads_all_part_files_in_a_folder(spark, tmp_path):
    site = tmp_path / "a site"
    write(site / "votes/2020.parquet/part 0.parquet", Id=[1, 2])
    write(site / "votes/2020.parquet/part 1.parquet", Id=[3])
    (site / "votes/2020.parquet/_SUCCESS").touch()
    write(site / "votes/2021.parquet", Id=[4])
    source = PublishedFiles(spark, site.as_uri(), ranged=True)
    assert_rows_equal(source.read(Dataset("votes", 2020)), zip([1, 2, 3]))
    assert_rows_equal(source.read(Dataset("votes", 2021)), [(4,)])
    write(site / "votes/2020.parquet/part 2.parquet", PostId=[5])
    with pytest.raises(ValueError, match="other columns"):
        source.read(Dataset("votes", 2020))


def test_range_reader_matches_native_reader_on_int96_timestamps(spark, tmp_path):
    path = tmp_path / "2020.parquet"
    noon = datetime(2020, 1, 1, 12)
    arrow_table = pa.table({"nested": [{"n": 1, "times": [noon]}], "time": [noon]})
    pq.write_table(arrow_table, path, use_deprecated_int96_timestamps=True)
    ranged_df = http.read_http_parquet(spark, path.as_uri())
    native_df = spark.read.parquet(str(path))
    assert (ranged_df.dtypes, ranged_df.collect()) == (
        native_df.dtypes,
        native_df.collect(),
    )


class FakeHttpServer(BaseHandler):
    """Serve HTTPS requests from memory without opening a network connection."""

    def __init__(self, content, ranges):
        self.content = content
        self.ranges = ranges
        self.etag = '"first"'

    def https_open(self, request):
        body, status = self.content, 200
        if self.ranges and request.has_header("Range"):
            start, end = map(
                int, request.get_header("Range").removeprefix("bytes=").split("-")
            )
            body, status = body[start : end + 1], 206
        headers = Message()
        headers["Content-Length"], headers["ETag"] = str(len(body)), self.etag
        return addinfourl(io.BytesIO(body), headers, request.full_url, status)


def test_remote_file(monkeypatch):
    server = FakeHttpServer(bytes(range(200)), ranges=True)
    opener = OpenerDirector()
    opener.add_handler(server)
    monkeypatch.setattr(http, "urlopen", opener.open)
    file = http.RemoteFile.at("https://files.example/2020.parquet")
    assert (file.size, file.fetch(150, 3)) == (200, bytes([150, 151, 152]))
    with pytest.raises(OSError, match="gave 2 of 5 bytes"):
        file.fetch(198, 5)
    server.ranges = False
    with pytest.raises(OSError, match="not served in ranges"):
        file.fetch(150, 3)
    server.etag = '"second"'
    with pytest.raises(OSError, match="changed"):
        file.fetch(0, 1)
