"""Test conversion of Spark paths for pyarrow and file I/O within tasks."""

import pytest
from closebook.task_files import create_file, open_file, split_path


@pytest.mark.parametrize(
    "path, system, inner",
    [
        ("/data/a b", "file:///", "/data/a b"),
        ("file:/data/100%", "file:///", "/data/100%"),
        ("file:///data/a:b", "file:///", "/data/a:b"),
        ("hdfs://names:8020/crawl/x", "hdfs://names:8020/", "/crawl/x"),
        ("s3a://bucket/crawl/a?b#c", "s3://bucket/", "/crawl/a?b#c"),
        ("S3N://bucket/x", "s3://bucket/", "/x"),
        ("gs://bucket/x", "gs://bucket/", "/x"),
        ("abfss://box@account.example.com/x", "abfss://box@account.example.com/", "/x"),
    ],
)
def test_split_path_maps_scheme_to_filesystem(path, system, inner):
    assert split_path(path) == (system, inner)


def test_failed_write_preserves_existing_file_and_removes_temp_file(tmp_path):
    path = f"file:{tmp_path}/100% part"
    with create_file(path) as file:
        file.write(b"whole")
    with pytest.raises(ConnectionError), create_file(path) as file:
        file.write(b"half")
        raise ConnectionError("input lost")
    with open_file(path) as file:
        assert file.read() == b"whole"
    assert [entry.name for entry in tmp_path.iterdir()] == ["100% part"]
