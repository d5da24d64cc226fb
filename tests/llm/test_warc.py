import io

import pytest

from ledgerscope.llm import warc

PAGES = [(1, "http://a/ b", "<p>é</p>"), (2, None, None), (3, "http://c", ""), (4, "http://d", "<p>é</p>"), (5, "http://e", "WARC/1.1\r\n\r\n"), (6, "http://f", "x" * 200_000)]


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip(spark, workdir, compress):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, payload string")
    out = warc.read_archives(warc.write_archives(pages, f"{workdir}/out", compress=compress)).collect()
    assert all(r.error is None for r in out)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in out}
    refers = {4: 1, 3: 2}
    assert got == {i: (len((p or "").encode()), warc.digest((p or "").encode()), "revisit" if i in refers else "response", refers.get(i)) for i, _, p in PAGES}
    assert {r.page_id: bytes(r.payload).decode() for r in out if r.record_type == "response"} == {i: p or "" for i, _, p in PAGES if i not in refers}


def archive(compress):
    records = [warc.record(i, "http://x", p.encode(), None, len(p), warc.digest(p.encode())) for i, p in enumerate(["one", "two" * 90_000, "three", "four"])]
    return [warc.gzip.compress(r, 6, mtime=0) if compress else r for r in records]


@pytest.mark.parametrize("compress", [True, False])
def test_reading_goes_on_behind_damage(compress):
    parts = archive(compress)
    # Deliberately damaged: bytes overwritten, junk between records, and a cut-off end.
    broken = parts[1][:len(parts[1]) // 2] + b"????" + parts[1][len(parts[1]) // 2 + 4:]
    data = b"junk\n" + parts[0] + broken + parts[2] + parts[3][:-20]
    rows = list(warc.salvage(io.BytesIO(data)))
    assert [r.get("page_id") for r in rows] == [None, 0, None, 2, None]
    assert sum(r["length"] for r in rows) == len(data) and [r["offset"] for r in rows[1:]] == [r["offset"] + r["length"] for r in rows[:-1]]
    assert rows[2]["length"] == len(broken) and all(("error" in r) == (r.get("page_id") is None) for r in rows)


def test_nothing_to_read(spark, workdir):
    pages = spark.createDataFrame([], "page_id long, url string, payload string")
    assert warc.read_archives(warc.write_archives(pages, f"{workdir}/out")).count() == 0 and list(warc.salvage(io.BytesIO(b""))) == []


def test_ids_stay_exact_beside_missing_ones(spark, workdir):
    large = (1 << 60) + 1
    pages = spark.createDataFrame([(large, "a", "same"), (large + 1, "b", "same"), (None, "c", "same"), (None, "d", "other"), (7, "e", "")], "page_id long, url string, payload string").coalesce(1)
    out = warc.read_archives(warc.write_archives(pages, f"{workdir}/out")).collect()
    assert {(r.url, r.page_id, r.record_type, r.refers_to) for r in out} == {
        ("a", large, "response", None), ("b", large + 1, "revisit", large), ("c", None, "revisit", large), ("d", None, "response", None), ("e", 7, "response", None)}


def test_archives_are_read_by_several_tasks(spark, workdir, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 1000)
    pages = spark.createDataFrame([(i, "u", str(i)) for i in range(40)], "page_id long, url string, payload string").repartition(8)
    paths = warc.write_archives(pages, f"{workdir}/out")
    assert warc.read_archives(paths).rdd.getNumPartitions() == paths.count() > 1
