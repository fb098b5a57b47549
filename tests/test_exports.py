"""Result files: the headed CSV export and the whole study run."""

from __future__ import annotations

import csv
import glob
import os
from decimal import Decimal

from carescope.plans import analyses as a
from carescope.plans import exports as x


def _parts(folder: str) -> list[str]:
    return sorted(glob.glob(os.path.join(folder, "part-*.csv")))


def test_state_cost_export_round_trip(spark, tables, tmp_path):
    ranking = a.state_cost_ranking(tables.hospital_costs).collect()
    back = x.state_cost_export(spark, tables.hospital_costs, str(tmp_path / "out"))
    files = _parts(str(tmp_path / "out" / "state_cost_ranking"))
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["state", "total_patients", "num_hospitals", "avg_payment"]
    body = lines[1:]
    # The file keeps the ranking order; every field parses back to the ranking's value.
    assert [r[0] for r in body] == [r.state for r in ranking]
    for fields, want in zip(body, ranking):
        assert int(fields[1]) == want.total_patients and int(fields[2]) == want.num_hospitals
        assert (Decimal(fields[3]) if fields[3] else None) == want.avg_payment
        assert fields[3] == "" or len(fields[3].split(".")[1]) == 2
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in body)


def test_export_nulls_and_trailing_zeros(spark, tmp_path):
    df = spark.createDataFrame([("AK", None, Decimal("10.50")), ("VT", 3, None)],
                               "state string, n bigint, avg_payment decimal(20,2)")
    path = x.write_csv_result(df.orderBy("state"), str(tmp_path / "r"))
    with open(_parts(path)[0]) as fh:
        assert fh.read().splitlines() == ["state,n,avg_payment", "AK,,10.50", "VT,3,"]
    back = x.read_csv_result(spark, path, df.columns).collect()
    assert [tuple(r) for r in back] == [("AK", "", "10.50"), ("VT", "3", "")]


def test_full_study_run_writes_eleven_results(spark, tables, tmp_path):
    t = tables
    out = x.full_study_run(spark, t.hospital_costs, t.community_vulnerability, t.hospital_quality, str(tmp_path / "run"))
    rows = {r.result: r for r in out.collect()}
    assert len(rows) == 11
    expected = x.eleven_analyses(t.hospital_costs, t.community_vulnerability, t.hospital_quality)
    for name, df in expected.items():
        assert rows[name].rows == df.count(), name
        assert len(_parts(rows[name].path.removeprefix("file:"))) == 1


def test_export_keeps_text_exactly(spark, tmp_path):
    texts = [" CA ", 'say "hi", twice', "a,b", "tab\t"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, name string").repartition(3).orderBy("n")
    path = x.write_csv_result(df, str(tmp_path / "r"))
    with open(_parts(path)[0], newline="") as fh:
        assert [r[1] for r in csv.reader(fh)][1:] == texts
    assert [r.name for r in x.read_csv_result(spark, path, ["n", "name"]).orderBy("n").collect()] == texts
