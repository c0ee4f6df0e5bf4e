import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import data_dir
from pluvio.functions.columns import canonical_path, iso_to_millis, partition_value, split_attributes, table_root, utc_day
from pluvio.operators import records
from pluvio.sources.pages import normalize_records
from pluvio.sources.tables import read_table
from reference_paging import iso_ms

DATE_CASES = [
    ("2010-01-01T00:15:00", 1262304900000),
    ("2010-01-01T02:15:00+02:00", 1262304900000),
    ("2010-01-01", 1262304000000),
    ("2010-01-01T00:15:00.9999", 1262304900999),
    ("1969-12-31T23:59:59.9995", -1),
    ("2010-01-03T16:45:00Z", 1262537100000),
    ("2010-01-01T19:45:00-01:00", 1262378700000),
    ("2010-01-01T00:15", 1262304900000),
    ("2012-02-29T00:00:00", 1330473600000),
    ("2010-02-30T00:00:00", None),
    ("1900-02-29", None),
    ("2010-13-01", None),
    ("2010-01-01T24:00:00", None),
    ("junk", None),
    ("", None),
    (None, None),
    ("01/02/2010", None),
    ("00:15:00", None),
    (" 2010-01-07T06:45:00 ", None),
    ("2010-01-01\n", None),
]


def test_iso_dates(spark):
    df = spark.createDataFrame([(s,) for s, _ in DATE_CASES], "s string")
    got = [r[0] for r in df.select(iso_to_millis("s")).collect()]
    assert got == [ms for _, ms in DATE_CASES]


@settings(max_examples=12, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.from_regex(r"\A\d{4}-[01]\d-[0-3]\d(T[0-2]\d:[0-6]\d(:[0-6]\d(\.\d{1,6})?)?(Z|[+-][0-2]\d:[0-6]\d)?)?\Z"),
            st.text(max_size=12),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_iso_dates_match_python_parser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(iso_to_millis("s")).collect()] == [iso_ms(t) for t in texts]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raw_dates_match_python_parser(spark, scale):
    raw = pq.read_table(f"{data_dir(scale)}/raw_records.parquet", columns=["date"]).column("date").to_pylist()
    expected = sorted((str(t), iso_ms(t)) for t in raw)
    got = read_table(spark, data_dir(scale), "raw_records").select("date", iso_to_millis("date")).collect()
    assert sorted((str(r[0]), r[1]) for r in got) == expected


def test_split_attributes(spark):
    cases = [(",,HT", ["", "", "HT"]), ("a,,", ["a", "", ""]), (" a, b", [" a", " b"]), ("", [""]), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "a string")
    assert [r[0] for r in df.select(split_attributes("a")).collect()] == [e for _, e in cases]


def test_utc_day_floors_negative_times(spark):
    df = spark.createDataFrame([(-1,), (0,), (86_399_999,), (86_400_000,)], "ms bigint")
    got = [str(r[0]) for r in df.select(utc_day("ms")).collect()]
    assert got == ["1969-12-31", "1970-01-01", "1970-01-01", "1970-01-02"]


def test_paths(spark):
    rows = [
        ("file:///lake/t/data/ingestion_timestamp_ms=12/a.parquet", "file:/lake/t/data/ingestion_timestamp_ms=12/a.parquet", "/lake/t", 12),
        ("file:/lake/t/data/b.parquet", "file:/lake/t/data/b.parquet", "/lake/t", None),
        ("/lake/t/data/c", "file:/lake/t/data/c", "/lake/t", None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "p string")
    got = df.select(canonical_path("p"), table_root("p"), partition_value("p")).collect()
    assert [tuple(r) for r in got] == [r[1:] for r in rows]


def test_normalize_keeps_rows_and_other_columns(spark):
    raw = spark.createDataFrame(
        [(1, 1, "A", "QPCP", "2010-01-01T00:15:00", ",,HT", 0), (1, 1, "A", "QPCP", "2010-01-01T00:15:00", ",,HT", 0)],
        "run_id bigint, page_offset bigint, station string, datatype string, date string, attributes string, value bigint",
    )
    out = normalize_records(raw, 1775000000000).collect()
    assert len(out) == 2
    assert out[0].asDict() == {
        "run_id": 1, "page_offset": 1, "station": "A", "datatype": "QPCP", "date": 1262304900000,
        "attributes": ["", "", "HT"], "value": 0, "ingestion_timestamp_ms": 1775000000000,
    }


def test_quarantine_reasons(spark):
    raw = spark.createDataFrame(
        [
            (1, 1, None, "QPCP", None, "", None),
            (1, 1, "  ", "QPCP", "junk", "", 1),
            (1, 1, "A", "QPCP", "2010-01-01", "", 1),
            (1, 1, "A", "QPCP", "2010-01-01", "", 1),
            (1, 1, "B", "QPCP", "2010-02-30T00:00:00", "", None),
        ],
        "run_id bigint, page_offset bigint, station string, datatype string, date string, attributes string, value bigint",
    )
    got = sorted((r.station or "", r.reasons) for r in records.quarantined(raw).collect())
    assert got == [
        ("", ["no_date", "no_station", "no_value"]),
        ("  ", ["bad_date", "no_station"]),
        ("B", ["bad_date", "no_value"]),
    ]
    assert records.accepted(raw).count() == 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_station_name_variants_match_python(spark, scale):
    import unicodedata
    from collections import Counter

    from pluvio.plans import jobs

    obs = pq.read_table(f"{data_dir(scale)}/precip_obs.parquet", columns=["station"]).column("station").to_pylist()
    stats = pq.read_table(f"{data_dir(scale)}/station_stats.parquet", columns=["station"]).column("station").to_pylist()
    counts = Counter(s for s in obs if s is not None)
    forms: dict = {}
    for text in {s for s in obs + stats if s is not None}:
        forms.setdefault(unicodedata.normalize("NFKC", text).strip().upper(), set()).add(text)
    expected = {
        c: (sorted(v), sum(counts[t] for t in v)) for c, v in forms.items() if len(v) >= 2
    }
    got = {r.canonical: (r.spellings, r.obs_rows) for r in jobs.station_name_variants(spark, data_dir(scale)).collect()}
    assert got == expected
