"""The hotel directory as a CSV file."""

from staylens.plans import hotels
from staylens.schemas import DIRECTORY_SCHEMA
from staylens.sources.csv_io import write_csv


def test_directory_csv_is_read_as_written(spark, tmp_path):
    rows = [
        ('Hotel "Am Markt"', "1 Main Street, Vienna Austria", "Vienna", 48.2, 16.37),
        ("Gran Hotel", "2 Side Street Milan Italy", "Milan", None, None),
    ]
    path = str(tmp_path / "directory")
    write_csv(spark.createDataFrame(rows, DIRECTORY_SCHEMA), path, DIRECTORY_SCHEMA.names)
    directory = hotels.read_hotel_directory(spark, path)
    assert directory.schema == DIRECTORY_SCHEMA
    assert sorted(map(tuple, directory.collect())) == sorted(rows)
