import pytest

from ledgerloom.llm.warc import storage_of


@pytest.mark.parametrize("uri, kind, path", [
    ("s3a://archives/2024/part?region=eu-west-1", "s3", "archives/2024/part"),
    ("s3n://archives/part?region=eu-west-1", "s3", "archives/part"),
    ("file:///data/part", "local", "/data/part"), ("/data/part", "local", "/data/part")])
def test_locations_as_spark_names_them(uri, kind, path):
    store, found = storage_of(uri)
    assert (store.type_name, found) == (kind, path)
