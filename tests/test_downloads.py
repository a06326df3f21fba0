"""Downloads that go on where an earlier run broke off."""

from __future__ import annotations

import hashlib

from tripmart.plans import downloads

PATH = "raw/green/2024/{:02d}/green_tripdata_2024-{:02d}.parquet"


def _run(spark, files, lake):
    listing = spark.createDataFrame([(path, version, size, url) for path, version, size, url in files], "object_path string, generation long, bytes long, source_url string")
    return {r.object_path: tuple(r)[1:] for r in downloads.resume(spark, listing, str(lake), part_bytes=10).collect()}


def test_only_missing_parts_of_the_served_version_are_fetched(spark, tmp_path):
    lake, served = tmp_path / "lake", tmp_path / "served"
    served.mkdir()
    # Made-up contents of 35, 20 and 0 bytes.
    contents = [bytes(range(35)), b"x" * 20, b""]
    paths = [PATH.format(month, month) for month in (1, 2, 3)]
    files = []
    for number, (path, data) in enumerate(zip(paths, contents)):
        (served / str(number)).write_bytes(data)
        files.append((path, 7, len(data), f"file://{served}/{number}"))
    for version, part, data in [(7, 1, contents[0][10:20]), (7, 3, contents[0][30:]), (7, 2, b"cut off"), (6, 0, b"old" * 3 + b"!")]:
        folder = lake / "_parts" / paths[0] / str(version) / "10"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / str(part)).write_bytes(data)

    digests = [hashlib.sha256(data).hexdigest() for data in contents]
    assert _run(spark, files, lake) == {paths[0]: (7, 35, digests[0], 2, 2, 20), paths[1]: (7, 20, digests[1], 0, 2, 20), paths[2]: (7, 0, digests[2], 0, 0, 0)}
    assert [(lake / path).read_bytes() for path in paths] == contents
    assert _run(spark, files, lake) == {paths[0]: (7, 35, digests[0], 4, 0, 0), paths[1]: (7, 20, digests[1], 2, 0, 0), paths[2]: (7, 0, digests[2], 0, 0, 0)}


def test_a_failed_part_leaves_the_raw_path_alone(spark, tmp_path):
    lake, source, path = tmp_path / "lake", tmp_path / "source", PATH.format(1, 1)
    source.write_bytes(b"first version")
    assert _run(spark, [(path, 1, 13, f"file://{source}")], lake)[path][1] == 13
    source.write_bytes(b"second version, cut")
    assert _run(spark, [(path, 2, 25, f"file://{source}")], lake) == {path: (2, None, None, 0, 1, 10)}
    assert (lake / path).read_bytes() == b"first version"
    source.write_bytes(b"second version, cut short")
    assert _run(spark, [(path, 2, 25, f"file://{source}")], lake)[path][3:] == (1, 2, 15)
    assert (lake / path).read_bytes() == b"second version, cut short"
    assert [file.name for file in (lake / path).parent.iterdir()] == [(lake / path).name]
