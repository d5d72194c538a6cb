"""Distance counts where many listings share one point, on places made up for the test."""

from marketlens.plans.activity import neighbour_counts


def test_places_at_one_point_are_counted(spark):
    rows = [(f"z{i}", 0.0, 0.0, ["Thai"] if i % 2 else []) for i in range(6000)]
    rows += [("near", 0.005, 0.0, ["Thai", "Sushi"]), ("far", 0.03, 0.0, []), ("alone", 50.0, 9.0, ["Thai"])]
    places = spark.createDataFrame(rows, "id string, lat double, lon double, families array<string>")
    got = {r.id: r for r in neighbour_counts(places, 1.0, 5.0).collect()}
    assert len(got) == len(rows)
    assert tuple(got["z0"])[1:] == (6000, 0, 0.0)
    assert tuple(got["z1"])[1:] == (6000, 3000, 0.0)
    assert tuple(got["near"])[1:3] == (6000, 3000) and 0.55 < got["near"].nearest_km < 0.56
    assert tuple(got["far"])[1:3] == (0, 0) and 2.7 < got["far"].nearest_km < 2.8
    assert tuple(got["alone"])[1:] == (0, 0, None)
