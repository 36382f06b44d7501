from pyspark.sql import functions as F

from reliachem.operators.lookups import JSON_SOURCE, response_value


def test_only_strings_of_wholly_valid_json_count(spark):
    good = '{"PropertyTable":{"Properties":[{"IsomericSMILES":"CCO"}]}}'
    # Deliberately damaged answers, made up for this test.
    bodies = {
        good: "CCO", f" {good}\n": "CCO", f"{good} more": None, f"{good}]": None, f"{good}}}": None, f"{good}] more": None,
        f"{good},{good}": None, good[:-1]: None, good.replace('"CCO"', "5"): None, good.replace('"CCO"', "null"): None,
        "<html>": None, "": None, "{}": None,
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = rows.select("body", response_value(F.lit(200), F.lit(JSON_SOURCE), F.col("body"))).collect()
    assert {b: v for b, v in got} == bodies
