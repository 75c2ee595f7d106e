"""Options for reading a database table in ranges, and lookups of numbers of any length."""

from tickstack.operators.lookups import contains_fragment
from tickstack.sinks.tables import TableRef
from tickstack.sources.relational import range_options


def test_range_options():
    table = TableRef.jdbc("jdbc:postgresql://host/db", "landing", driver="org.postgresql.Driver", fetchsize="50")
    options = range_options(table, "id", 8, 1, 900)
    assert options == {
        "url": "jdbc:postgresql://host/db", "dbtable": "landing", "partitionColumn": "id", "lowerBound": "1", "upperBound": "900",
        "numPartitions": "8", "fetchsize": "50", "driver": "org.postgresql.Driver"}
    assert range_options(table, "id", 8, 5, 5)["upperBound"] == "6"


def test_long_integers_are_told_apart(spark):
    one, other = "1" * 40, "1" * 39 + "2"
    texts = [f'{{"n": {one}}}', f'{{"n": {other}}}', f'{{"n": "{one}"}}', f'{{"n": [{one}.0, 1]}}', '{"n": 1}', None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, kafka_value string")

    def found(fragment):
        return sorted(row["id"] for row in contains_fragment(rows, fragment).collect())

    assert found(f'{{"n": {one}}}') == [0] and found(f'{{"n": {other}}}') == [1] and found(f'{{"n": [{one}]}}') == [3]
    assert found('{"n": 1e0}') == [4]
