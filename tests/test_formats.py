"""Written files hold exactly the expected lines, in row order."""

import gzip
import os
from eventlearn.sources.formats import read_int_lines, write_int_lines


def lines_of(folder, opened, suffix):
    """The lines of all part files in order, each part's header included."""
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-") and name.endswith(suffix):
            with opened(os.path.join(folder, name), "rt") as file:
                lines.append(file.read().splitlines())
    return lines


def test_integer_lines_are_written_in_order_and_read_back(spark, tmp_path):
    path = str(tmp_path / "folds")
    write_int_lines(spark.createDataFrame([(1, 4), (0, 3), (2, -5)], "row_id long, fold int"), "fold", path)
    assert [line for p in lines_of(path, open, ".txt") for line in p] == ["3", "4", "-5"]
    assert sorted(map(tuple, read_int_lines(spark, path, "fold").collect())) == [(0, 3), (1, 4), (2, -5)]
