"""Audience profiles: hand-written devices, and the laws of the sums."""

from eventlearn.plans.audience import audience


def test_known_and_predicted_devices_add_up(spark):
    uses = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (3, 8), (9, 8), (9, 9)], "device_id long, app_id long")
    known = spark.createDataFrame([(1, 0), (2, 1)], "device_id long, code int")
    # device 2 is known and predicted; device 9 is neither
    guesses = spark.createDataFrame([(2, [1.0, 0.0]), (3, [0.25, 0.75])], "device_id long, probability array<double>")
    got = sorted(tuple(r) for r in audience(uses, known, guesses, ["F", "M"]).collect())
    assert got == [(7, "F", 3, 1, 1.25, 1.25 / 3), (7, "M", 3, 1, 1.75, 1.75 / 3),
                   (8, "F", 1, 0, 0.25, 0.25), (8, "M", 1, 0, 0.75, 0.75)]


def test_without_predictions_expected_devices_are_the_known_ones(spark):
    uses = spark.createDataFrame([(1, 7), (2, 7)], "device_id long, app_id long")
    known = spark.createDataFrame([(1, 0), (2, 0)], "device_id long, code int")
    guesses = spark.createDataFrame([], "device_id long, probability array<double>")
    got = sorted(tuple(r) for r in audience(uses, known, guesses, ["F", "M"]).collect())
    assert got == [(7, "F", 2, 2, 2.0, 1.0), (7, "M", 2, 0, 0.0, 0.0)]
