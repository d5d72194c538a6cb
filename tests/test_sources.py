import os

from marketlens.plans.warehouse import Warehouse
from marketlens.sources.raw import RawSources, read_csv, read_json, read_source


def _same(a, b):
    cols = a.columns
    assert sorted(map(tuple, a.select(cols).collect()), key=repr) == \
        sorted(map(tuple, b.select(cols).collect()), key=repr)


def test_json_lines_round_trip(spark, odd, scratch):
    for name in ["business", "checkin", "review"]:
        df = read_source(spark, odd, name)
        path = os.path.join(scratch, f"{name}.json")
        df.write.json(path)
        _same(df, read_json(spark, path, name))


def test_csv_round_trip_keeps_quotes_and_line_breaks(spark, odd, scratch):
    for name in ["tip", "checkin", "elite", "friend"]:
        df = read_source(spark, odd, name)
        path = os.path.join(scratch, f"{name}.csv")
        df.write.option("header", True).option("escape", '"').csv(path)
        _same(df, read_csv(spark, path, name))


def test_warehouse_from_json_equals_parquet(spark, odd, scratch):
    for name in ["business", "checkin", "tip", "reviewer", "elite", "review", "friend"]:
        read_source(spark, odd, name).write.json(os.path.join(scratch, f"{name}.json"))
    from_json = Warehouse.build(spark, RawSources.read(spark, scratch, fmt="json"))
    from_parquet = Warehouse.build(spark, RawSources.read(spark, odd))
    for name in ["dim_business", "dim_user", "fact_review", "fact_checkin", "fact_tip"]:
        _same(from_parquet.tables()[name], from_json.tables()[name])
